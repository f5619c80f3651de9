"""Column expressions for tick data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, upper, when

SIDES = ("buyer", "seller")


def normalize_pair(raw_pair: Column | str) -> Column:
    """Normalize a user-entered trading pair by trimming whitespace and converting to uppercase."""
    return upper(
        regexp_replace(raw_pair, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    )


def trade_type() -> Column:
    """Return the maker side, ``buyer`` or ``seller``. Defaults to ``seller`` when unknown."""
    return when(col("is_buyer_maker"), "buyer").otherwise("seller")


def notional() -> Column:
    """Compute the traded amount in the quote asset. The stored ``quote_qty`` is not trusted."""
    return col("price") * col("quantity")


def side_quantities() -> dict[str, Column]:
    """Return one column per side: the tick's quantity for its maker side, and null for the other."""
    return {
        f"{side}_quantity": when(trade_type() == side, col("quantity"))
        for side in SIDES
    }


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
