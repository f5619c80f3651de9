"""Column expressions for word tokenization, case checks and pattern matching.

Text is split into tokens on ASCII whitespace. A token's word is its first run of letters,
numbers, marks, dots, hyphens and underscores: ``(the)`` gives ``the``, ``don't`` gives
``don``, and ``etc.`` keeps its dot. No normalization is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    endswith,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    rtrim,
    split,
    struct,
    transform,
    translate,
    when,
)

# Regex patterns for word characters and for the word classes used in the statistics.
WORD_CHARACTER = r"[\p{L}\p{N}\p{M}._-]"
WORD = f"{WORD_CHARACTER}+"
LATIN = r"[A-Za-z]+"
CYRILLIC = r"[Ѐ-ӿ]+"
SHORT_ABBREVIATION = r"[\p{L}\p{M}]{1,2}\."
DOTTED_ABBREVIATION = r"\p{L}\.\p{L}\."
INITIAL = r"\p{IsUppercase}\."
INITIALS = f"(?:{INITIAL}){{1,2}}"
SURNAME = r"\p{Lu}\p{Ll}[\p{L}\p{M}-]*"

# Uppercase character classes: any script, or the basic Latin and Cyrillic alphabets only.
UNICODE_UPPERCASE = r"\p{IsUppercase}"
BASIC_UPPERCASE = "[A-ZА-Я]"


def extract_words(text: Column | str, lower: bool = False) -> Column:
    """Extract an array of words in a single pass. Null text yields an empty array."""
    words = regexp_extract_all(coalesce(text, lit("")), lit(rf"({WORD})\S*"), 1)
    return lowercase_words(words) if lower else words


def lowercase_words(words: Column) -> Column:
    """Lowercase each word in an array."""
    return transform(words, F.lower)


def extract_words_with_positions(text: Column | str) -> Column:
    """Extract an array of ``(pos, word)`` structs, where ``pos`` also counts tokens without a word."""
    tokens = transform(
        split(text, r"\s+"),
        lambda token, pos: struct(
            pos.alias("pos"), regexp_extract(token, WORD, 0).alias("word")
        ),
    )
    return F.filter(tokens, lambda token: token["word"] != "")


def extract_inner_separators(text: Column | str) -> Column:
    """Extract the separators between runs of word characters within a token, like the apostrophe in ``don't``."""
    pattern = rf"{WORD}([\S&&[^{WORD_CHARACTER}]]++(?={WORD_CHARACTER}))?"
    return array_remove(regexp_extract_all(text, lit(pattern), 1), "")


def matches_pattern(word: Column | str, pattern: str) -> Column:
    """Check whether the whole word matches a regex pattern."""
    return rlike(word, lit(rf"\A(?:{pattern})\z"))


def has_letter(word: Column | str) -> Column:
    """Check whether the word contains at least one letter."""
    return rlike(word, lit(r"\p{L}"))


def ends_in_dot(word: Column | str) -> Column:
    """Check whether the word ends with a dot, which may mark an abbreviation or the end of a sentence."""
    return endswith(word, lit("."))


def without_final_dots(word: Column | str) -> Column:
    """Strip trailing dots from the word."""
    return rtrim(word, lit("."))


def strip_diacritics(word: Column | str) -> Column:
    """Strip commonly omitted diacritics from a lowercase word: combining marks and the dots of ё."""
    return translate(regexp_replace(word, r"\p{M}", ""), "ё", "е")


def starts_with_uppercase(
    word: Column | str, uppercase_pattern: str = UNICODE_UPPERCASE
) -> Column:
    """Check whether the first character is uppercase. Titlecase letters do not count."""
    return rlike(word, lit(rf"\A{uppercase_pattern}"))


def is_all_uppercase(word: Column | str) -> Column:
    """Check whether the word has an uppercase character and no lowercase or titlecase characters."""
    return rlike(word, lit(UNICODE_UPPERCASE)) & ~rlike(
        word, lit(r"[\p{IsLowercase}\p{Lt}]")
    )


def classify_abbreviation(word: Column | str) -> Column:
    """Return ``short`` for words like ``pp.``, ``dotted`` for words like ``e.g.``, otherwise null."""
    abbreviation_type = when(matches_pattern(word, SHORT_ABBREVIATION), "short").when(
        matches_pattern(word, DOTTED_ABBREVIATION), "dotted"
    )
    # Run the cheap suffix check first so most words skip both regexes.
    return when(ends_in_dot(word), abbreviation_type)


def detect_alphabet(word: Column | str) -> Column:
    """Return ``latin`` or ``cyrillic`` for words written entirely in that alphabet, otherwise ``other``."""
    return (
        when(matches_pattern(word, LATIN), "latin")
        .when(matches_pattern(word, CYRILLIC), "cyrillic")
        .otherwise("other")
    )
