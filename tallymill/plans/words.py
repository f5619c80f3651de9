"""Word count queries over ``corpus_lines``, ``corpus_revisions`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import corpus
from tallymill.operators.text import articles, forms, report, tokens, vocabulary
from tallymill.plans.sql_parts import ARTICLE_TEXT, CAPITAL_PATTERN, IS_LATIN, words
from tallymill.runtime import scratch_folder, repartition_small_input
from tallymill.sources.corpus import read_article_table
from tallymill.sources.inputs import read_input_table

_LISTED = 20


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token with its line ID, position and length."""
    return tokens.tokenize(read_article_table(spark, folder), "line_id")


CORPUS_TOKENS_SQL = (
    f"SELECT line_id, pos, word, length(word)::INT AS word_length FROM {words()}"
)


def word_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token with the previous and next token in its line."""
    return tokens.extract_token_neighbours(read_article_table(spark, folder), "line_id")


WORD_NEIGHBOURS_SQL = f"FROM {words()}"


def longest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 longest distinct words."""
    return vocabulary.get_longest_words(read_article_table(spark, folder), _LISTED)


LONGEST_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY length(word) DESC, word)::INT AS place,
           word, length(word)::INT AS word_length
    FROM (SELECT DISTINCT word FROM {words()}) QUALIFY place <= 20"""


def mean_word_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total word count and the mean word length."""
    return vocabulary.mean_word_length(read_article_table(spark, folder))


MEAN_WORD_LENGTH_SQL = (
    f"SELECT count(*) AS word_count, avg(length(word)) AS mean_length FROM {words()}"
)


def top_latin_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent Latin-script words."""
    return vocabulary.get_top_latin_words(read_article_table(spark, folder), _LISTED)


TOP_LATIN_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count DESC, word_lower)::INT AS place, *
    FROM (SELECT lower(word) AS word_lower, count(*) AS count FROM {words()} WHERE {IS_LATIN} GROUP BY ALL)
    QUALIFY place <= 20"""


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with distinct line counts and cumulative coverage."""
    return vocabulary.compute_word_frequencies(read_article_table(spark, folder))


WORD_FREQUENCIES_SQL = f"""
    SELECT *, row_number() OVER ranking AS place,
           sum(total_count) OVER ranking / sum(total_count) OVER () AS cumulative_share
    FROM (SELECT lower(word) AS word_lower, count(*) AS total_count, count(DISTINCT line_id) AS line_count
          FROM {words()} GROUP BY ALL)
    WINDOW ranking AS (ORDER BY total_count DESC, word_lower)"""


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative word count and vocabulary size after each 1% of the dump."""
    return vocabulary.vocabulary_growth(read_article_table(spark, folder), "line_id")


VOCABULARY_GROWTH_SQL = f"""
    WITH placed AS (
        SELECT line_id - (line_id % width + width) % width AS from_id,
               row_number() OVER (PARTITION BY lower(word) ORDER BY line_id, pos) = 1 AS is_new
        FROM (SELECT *, (SELECT (max(line_id) - min(line_id)) // 100 + 1 FROM corpus_lines) AS width
              FROM {words()}))
    SELECT from_id, count(*) FILTER (is_new) AS new_words,
           sum(count(*)) OVER (ORDER BY from_id)::BIGINT AS word_count,
           sum(new_words) OVER (ORDER BY from_id)::BIGINT AS vocabulary_size
    FROM placed GROUP BY from_id"""


def cut_off_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words dropped after each non-whitespace separator, such as an apostrophe."""
    return vocabulary.cut_off_words(read_article_table(spark, folder))


CUT_OFF_WORDS_SQL = rf"""
    WITH pieces AS (
        SELECT line_id, unnest(regexp_split_to_array({ARTICLE_TEXT}, '[ \t-\r]+')) AS piece FROM corpus_lines)
    SELECT separator, count(*) AS total_count, count(DISTINCT line_id) AS line_count
    FROM (SELECT line_id, unnest(regexp_split_to_array(piece, '[\pL\pN\pM._-]+')[2:-2]) AS separator
          FROM pieces)
    GROUP BY separator"""


def word_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and maximum word length, per alphabet and overall."""
    return vocabulary.compute_word_length_stats(read_article_table(spark, folder))


WORD_LENGTH_PROFILE_SQL = f"""
    SELECT alphabet, count(*) AS word_count, avg(size) AS mean_length,
           list(size ORDER BY size)[(count(*) + 1) // 2] AS median_length, max(size) AS max_length
    FROM (SELECT length(word)::INT AS size,
                 unnest(['all', CASE WHEN {IS_LATIN} THEN 'latin'
                                     WHEN regexp_full_match(word, '[Ѐ-ӿ]+') THEN 'cyrillic'
                                     ELSE 'other' END]) AS alphabet
          FROM {words()})
    GROUP BY alphabet"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct words, per alphabet and overall."""
    return vocabulary.estimate_vocabulary_size(read_article_table(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words that make up more than 0.1% of all tokens, with approximate counts."""
    return vocabulary.estimate_frequent_words(read_article_table(spark, folder))


def _word_stats_sql(groups: str, occurrences: str, key: str) -> str:
    return f"""
        WITH occurrences AS {occurrences},
        overall AS (
            SELECT {key} AS key, count(*) AS uses, count(DISTINCT lower(word)) AS different,
                   avg(length(word)) AS mean_length,
                   first(word ORDER BY length(word) DESC, word) AS longest_word
            FROM occurrences GROUP BY ALL),
        latin AS (
            SELECT key, first(word ORDER BY uses DESC, word) AS top_latin_word
            FROM (SELECT {key} AS key, lower(word) AS word, count(*) AS uses
                  FROM occurrences WHERE {IS_LATIN} GROUP BY ALL)
            GROUP BY key)
        SELECT own.*, coalesce(uses, 0) AS word_count, coalesce(different, 0) AS distinct_words,
               mean_length, longest_word, top_latin_word
        FROM {groups} AS own
        LEFT JOIN overall ON overall.key IS NOT DISTINCT FROM {key}
        LEFT JOIN latin ON latin.key IS NOT DISTINCT FROM {key}"""


def article_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word statistics for each line."""
    return report.compute_document_word_stats(
        read_article_table(spark, folder), "line_id"
    )


ARTICLE_WORD_STATS_SQL = _word_stats_sql(
    "(SELECT line_id FROM corpus_lines)", words(), "line_id"
)


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five keywords of each line by TF-IDF score."""
    return articles.extract_keywords(read_article_table(spark, folder), "line_id")


ARTICLE_KEYWORDS_SQL = rf"""
    WITH scored AS (
        SELECT *, count(*) OVER (PARTITION BY word_lower) AS line_count,
               count * ln((SELECT count(*) FROM corpus_lines) / line_count) AS score
        FROM (SELECT line_id, lower(word) AS word_lower, count(*) AS count
              FROM {words()} WHERE regexp_matches(word, '\pL') GROUP BY ALL))
    SELECT line_id,
           row_number() OVER (PARTITION BY line_id ORDER BY round(score, 9) DESC, word_lower)::INT AS place,
           word_lower, count, line_count, score
    FROM scored QUALIFY place <= 5"""


def word_stats_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word statistics for each language in ``documents``."""
    return report.compute_group_word_stats(
        repartition_small_input(read_input_table(spark, folder, "documents")), ["lang"]
    )


WORD_STATS_BY_LANGUAGE_SQL = "SELECT * EXCLUDE (distinct_words) FROM ({})".format(
    _word_stats_sql(
        "(SELECT lang, count(*) AS document_count FROM documents GROUP BY lang)",
        words("documents", "lang", "text"),
        "lang",
    )
)


def word_form_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each word of five or more characters to a group of forms that differ only in their suffix."""
    return forms.group_word_forms(read_article_table(spark, folder))


WORD_FORM_GROUPS_SQL = f"""
    WITH RECURSIVE counts AS MATERIALIZED (
        SELECT lower(word) AS word_lower, count(*) AS total_count
        FROM {words()} WHERE length(word_lower) >= 5 GROUP BY ALL),
    spellings AS (SELECT word_lower, unnest([word_lower, left(word_lower, -1)]) AS spelling FROM counts),
    links AS MATERIALIZED (
        SELECT a.word_lower AS origin, b.word_lower AS target
        FROM spellings AS a JOIN spellings AS b USING (spelling)),
    reach AS (
        SELECT word_lower AS member, word_lower AS reached FROM counts
        UNION SELECT member, target FROM reach JOIN links ON reached = origin),
    groups AS (
        SELECT member AS word_lower, min(reached) AS group_word, count(*) AS group_size,
               sum(total_count)::BIGINT AS group_count
        FROM reach JOIN counts ON reached = counts.word_lower GROUP BY member)
    FROM counts JOIN groups USING (word_lower)"""


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that differ only in diacritics (stress marks, or Cyrillic yo versus ye)."""
    return forms.spelling_variants(read_article_table(spark, folder))


SPELLING_VARIANTS_SQL = rf"""
    SELECT *, first(word_lower) OVER (alike ORDER BY total_count DESC, word_lower) AS usual_spelling,
           count(*) OVER alike AS spellings, sum(total_count) OVER alike::BIGINT AS group_count
    FROM (SELECT lower(word) AS word_lower, count(*) AS total_count FROM {words()} GROUP BY ALL)
    WINDOW alike AS (PARTITION BY replace(regexp_replace(word_lower, '\pM', '', 'g'), 'ё', 'е'))
    QUALIFY spellings > 1"""


def revision_word_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each revision adds and removes relative to the previous version."""
    revisions = read_article_table(spark, folder, "corpus_revisions")
    return articles.diff_revisions(
        read_article_table(spark, folder), revisions, "line_id"
    )


REVISION_WORD_CHANGES_SQL = rf"""
    WITH versions AS (
        SELECT *, split_part(line, chr(9), 1) AS url,
               [lower(regexp_extract(piece, '[\pL\pN\pM._-]+'))
                FOR piece IN regexp_split_to_array({ARTICLE_TEXT}, '[ \t-\r]+')
                IF regexp_matches(piece, '[\pL\pN\pM._-]')] AS new
        FROM (FROM corpus_lines UNION ALL BY NAME FROM corpus_revisions)),
    compared AS (
        SELECT *, lag(new, 1, []) OVER history AS old, row_number() OVER history = 1 AS is_new
        FROM versions
        WINDOW history AS (PARTITION BY url ORDER BY line_id NULLS LAST, revised_at, revision_id))
    SELECT revision_id, url, is_new, len(old)::INT AS words_before, len(new)::INT AS words_after,
           (list_unique(old || new) - list_unique(old))::INT AS added_words,
           (list_unique(old || new) - list_unique(new))::INT AS removed_words
    FROM compared WHERE revision_id IS NOT NULL"""


def refresh_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the articles and their word counts, apply the revisions, and return the updated counts."""
    store_path = scratch_folder(spark, "articles")
    corpus.initialize_store(read_article_table(spark, folder), store_path)
    corpus.apply_revisions(
        read_article_table(spark, folder, "corpus_revisions"), store_path
    )
    return corpus.read_word_counts(spark, store_path)


REFRESH_WORD_COUNTS_SQL = f"""
    WITH newest AS (
        SELECT split_part(line, chr(9), 1) AS url, arg_max(line, (revised_at, revision_id)) AS line
        FROM corpus_revisions GROUP BY url),
    revised AS (
        FROM newest
        UNION ALL FROM (SELECT split_part(line, chr(9), 1) AS url, line FROM corpus_lines)
        ANTI JOIN newest USING (url)),
    earlier AS (SELECT lower(word) AS word_lower, count(*) AS uses FROM {words()} GROUP BY ALL)
    SELECT lower(word) AS word_lower, count(*) AS total_count,
           count(*) FILTER (regexp_matches(word, '^{CAPITAL_PATTERN}')) AS capitalized_count,
           coalesce(uses, 0) AS previous_count
    FROM {words("revised", "url")} LEFT JOIN earlier ON lower(word) = earlier.word_lower GROUP BY ALL"""
