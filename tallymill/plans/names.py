"""Queries that find names, abbreviations, phrases and sentences in ``corpus_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.words import BASIC_UPPERCASE
from tallymill.models import casing, expansions
from tallymill.operators.text import abbreviations, lists, mentions, phrases
from tallymill.plans.sql_parts import (
    ABBREVIATION_KIND,
    CAPITAL_PATTERN,
    word_lists_sql,
    words,
)
from tallymill.sources.corpus import read_article_table


def _word_list_sql(
    kind: str, count_alias: str, capital_pattern: str = CAPITAL_PATTERN
) -> str:
    return f"SELECT word_lower, total_count, hits AS {count_alias} FROM {word_lists_sql(capital_pattern)} WHERE kind = '{kind}'"


def capitalized_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent words that usually start with an uppercase letter in any script."""
    return lists.find_capitalized_words(read_article_table(spark, folder))


CAPITALIZED_WORDS_SQL = _word_list_sql("capitalized", "capitalized_count")


def capitalized_words_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent words that usually start with a basic Latin or Cyrillic uppercase letter."""
    return lists.find_capitalized_words(
        read_article_table(spark, folder), BASIC_UPPERCASE
    )


CAPITALIZED_WORDS_BASIC_SQL = _word_list_sql(
    "capitalized", "capitalized_count", BASIC_UPPERCASE
)


def short_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stable abbreviations of one or two letters followed by a period."""
    return lists.find_stable_abbreviations(read_article_table(spark, folder), ["short"])


SHORT_ABBREVIATIONS_SQL = _word_list_sql("short", "suitable_count")


def dotted_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stable two-letter abbreviations of the form ``x.y.``."""
    return lists.find_stable_abbreviations(
        read_article_table(spark, folder), ["dotted"]
    )


DOTTED_ABBREVIATIONS_SQL = _word_list_sql("dotted", "suitable_count")


def abbreviation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word that matches an abbreviation pattern."""
    return abbreviations.count_abbreviations(read_article_table(spark, folder))


ABBREVIATION_COUNTS_SQL = f"""
    SELECT word, {ABBREVIATION_KIND} AS kind, count(*) AS count
    FROM {words()} WHERE kind IS NOT NULL GROUP BY ALL"""


def abbreviation_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most frequent words before and after each abbreviation candidate."""
    return abbreviations.get_abbreviation_contexts(read_article_table(spark, folder))


ABBREVIATION_CONTEXTS_SQL = f"""
    WITH sides AS (
        SELECT lower(word) AS word_lower, unnest(['prev', 'next']) AS side,
               lower(unnest([prev, next])) AS neighbour
        FROM {words()} WHERE {ABBREVIATION_KIND} IS NOT NULL)
    SELECT word_lower, side,
           row_number() OVER (PARTITION BY word_lower, side ORDER BY total_count DESC, neighbour)::INT
               AS place,
           neighbour, total_count
    FROM (SELECT *, count(*) AS total_count FROM sides WHERE neighbour IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 3"""


def learn_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stems of any length strongly associated with a trailing period, by log-likelihood ratio."""
    return abbreviations.learn_abbreviations(read_article_table(spark, folder))


LEARN_ABBREVIATIONS_SQL = rf"""
    WITH stems AS (
        SELECT rtrim(lower(word), '.') AS stem, count(*) AS n, count(*) FILTER (word LIKE '%.') AS k
        FROM {words()} WHERE regexp_matches(word, '\pL') GROUP BY ALL)
    SELECT stem, n AS total_count, k AS dotted_count,
           2 * (if(k = 0, 0, k * ln(k / (n * p)))
                + if(k = n, 0, (n - k) * ln((n - k) / (n * (1 - p))))) AS score
    FROM (SELECT *, sum(k) OVER () / sum(n) OVER () AS p FROM stems)
    WHERE k / n > greatest(0.5, p) AND score > 10.83"""


def expand_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the detected abbreviations to their full forms."""
    return expansions.expand_abbreviations(read_article_table(spark, folder))


def capitalized_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring multi-word names as sequences of capitalized words."""
    return phrases.capitalized_phrases(read_article_table(spark, folder))


def _runs_sql(end_condition: str) -> str:
    """Build a subquery that assigns each word a per-line run ID, incremented after ``end_condition`` matches."""
    return f"""(
        SELECT *, count_if(is_end) OVER (PARTITION BY line_id ORDER BY pos) - is_end::INT AS run
        FROM (SELECT *, {end_condition} AS is_end FROM {words()}))"""


_NAME_ENDS = f"NOT regexp_matches(word, '^{CAPITAL_PATTERN}') OR (word LIKE '%.' AND length(word) > 4)"
CAPITALIZED_PHRASES_SQL = f"""
    WITH phrases AS (
        SELECT line_id, rtrim(string_agg(word, ' ' ORDER BY pos), '.') AS phrase, count(*)::INT AS word_count
        FROM {_runs_sql(_NAME_ENDS)} WHERE regexp_matches(word, '^{CAPITAL_PATTERN}') GROUP BY line_id, run)
    SELECT phrase, word_count, count(*) AS total_count, count(DISTINCT line_id) AS line_count
    FROM phrases WHERE word_count >= 2 GROUP BY ALL HAVING total_count >= 2"""


def initialled_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count person names written as initials followed by a surname."""
    return phrases.initialled_names(read_article_table(spark, folder))


INITIALLED_NAMES_SQL = rf"""
    SELECT rtrim(next, '.') AS surname,
           if(regexp_full_match(prev || ' ' || word, '{CAPITAL_PATTERN}\. {CAPITAL_PATTERN}\.'), prev || word, word)
               AS initials,
           count(*) AS total_count
    FROM {words()}
    WHERE regexp_full_match(word, '({CAPITAL_PATTERN}\.){{1,2}}')
        AND regexp_full_match(surname, '\p{{Lu}}\p{{Ll}}[\pL\pM-]*')
    GROUP BY ALL"""


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent bigrams and score them by lift."""
    return phrases.find_collocations(read_article_table(spark, folder))


WORD_COLLOCATIONS_SQL = f"""
    SELECT *, pair_count * sum(pair_count) OVER () / sum(pair_count) OVER (PARTITION BY first_word)
              / sum(pair_count) OVER (PARTITION BY second_word) AS lift
    FROM (SELECT lower(word) AS first_word, lower(next) AS second_word, count(*) AS pair_count
          FROM {words()} WHERE next IS NOT NULL GROUP BY ALL)
    QUALIFY pair_count > 10"""


def sentence_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of sentence lengths in words."""
    return phrases.compute_sentence_length_histogram(
        read_article_table(spark, folder), "line_id"
    )


_SENTENCE_ENDS = rf"""
    word LIKE '%.' AND NOT regexp_full_match(word, '({CAPITAL_PATTERN}\.){{1,2}}')
    AND lower(word) NOT IN (SELECT word_lower FROM {word_lists_sql()} WHERE kind <> 'capitalized')"""
SENTENCE_LENGTHS_SQL = f"""
    SELECT word_count, count(*) AS sentence_count
    FROM (SELECT count(*)::INT AS word_count FROM {_runs_sql(_SENTENCE_ENDS)} GROUP BY line_id, run)
    GROUP BY word_count"""


def predict_word_case(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a truecasing model on the corpus dump and apply it to the lowercased words of the revisions."""
    model = casing.fit_case_model(read_article_table(spark, folder))
    return casing.predict_case(
        read_article_table(spark, folder, "corpus_revisions"), model, "revision_id"
    )


def article_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of each article's title and the articles containing them, excluding same-URL matches."""
    return mentions.article_mentions(read_article_table(spark, folder), "line_id")


def _dotless_words_sql(field_number: int) -> str:
    return f"""(
        SELECT line_id, split_part(line, chr(9), 1) AS url, list(rtrim(word, '.') ORDER BY pos) AS words
        FROM {words(text=f"split_part(line, chr(9), {field_number})")} JOIN corpus_lines USING (line_id)
        WHERE rtrim(word, '.') <> '' GROUP BY ALL)"""


ARTICLE_MENTIONS_SQL = f"""
    WITH names AS MATERIALIZED {_dotless_words_sql(2)},
    parts AS (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM names),
    texts AS (
        SELECT line_id, url, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM {_dotless_words_sql(3)}),
    mentions AS (
        SELECT parts.line_id, texts.line_id AS citing
        FROM parts JOIN texts ON parts.word = texts.word AND parts.url <> texts.url
        GROUP BY parts.line_id, texts.line_id, texts.place - parts.place
        HAVING count(*) = min(len(parts.words)))
    SELECT line_id, array_to_string(words, ' ') AS name,
           count(citing) AS mention_count, count(DISTINCT citing) AS line_count
    FROM names LEFT JOIN mentions USING (line_id) GROUP BY ALL"""
