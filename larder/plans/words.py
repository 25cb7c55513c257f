"""Word-count jobs over ``text_lines`` (and ``documents`` and product names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import words
from larder.plans.duckdb_sql import duck_tokens
from larder.plans.products import NUTRITION_CLEAN_SQL, clean_products
from larder.sources.tables import read_table

LINES = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased, split on ASCII white space, counted per word,
    ordered by count descending then word."""
    return words.word_count(_lines(spark, tables_dir), "value")


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the word count."""
    return words.top_words(_lines(spark, tables_dir), "value", n)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: line id, 1-based position, word."""
    return words.tokenize_lines(_lines(spark, tables_dir), "line_id", "value")


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens, distinct words and the most frequent word."""
    return words.corpus_stats(_lines(spark, tables_dir), "value")


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that belong together, such as names and set phrases."""
    return words.word_pairs(_lines(spark, tables_dir), "value")


def word_count_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per source file."""
    return words.word_counts_by(_lines(spark, tables_dir), "doc", "value")


def top_words_per_doc(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of each source file, ranked."""
    counts = words.word_counts_by(_lines(spark, tables_dir), "doc", "value")
    return words.top_words_per_group(counts, "doc", n)


def distinctive_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` words that set each source file apart from the others."""
    return words.distinctive_words(word_count_by_doc(spark, tables_dir), "doc", n)


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count over ``documents.text``."""
    return words.word_count(read_table(spark, tables_dir, "documents").select("text"), "text")


def word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of ``documents.text`` per language."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    return words.word_counts_by(docs, "lang", "text")


def word_count_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the names of the product rows cleaning keeps."""
    return words.word_count(clean_products(spark, tables_dir), "product_name")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return words.approx_distinct_words(_lines(spark, tables_dir), "value")


def approx_frequent_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all tokens, estimated counts."""
    return words.frequent_words(_lines(spark, tables_dir), "value", support)


# DuckDB statements stating what the word counts return, over views named as
# the tables.
def _duck_words(text: str, table: str, keep: str = "") -> str:
    cols = f"{keep}, " if keep else ""
    return f"SELECT {cols}word FROM (SELECT {cols}unnest({duck_tokens(text)}) AS word FROM {table}) WHERE word <> ''"


WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_duck_words('value', 'text_lines')}) GROUP BY word"

TOP_WORDS_SQL = f"SELECT word, count FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20"

WORD_COUNT_DOCUMENTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_duck_words('text', 'documents')}) GROUP BY word"

WORD_COUNT_BY_DOC_SQL = (
    f"SELECT doc, word, count(*)::BIGINT AS count FROM ({_duck_words('value', 'text_lines', 'doc')}) GROUP BY doc, word"
)

WORD_COUNT_BY_LANG_SQL = (
    f"SELECT lang, word, count(*)::BIGINT AS count FROM ({_duck_words('text', 'documents', 'lang')}) GROUP BY lang, word"
)

TOP_WORDS_PER_DOC_SQL = f"""
SELECT doc, rank, word, count FROM (
  SELECT doc, word, count, (row_number() OVER (PARTITION BY doc ORDER BY count DESC, word))::INTEGER AS rank
  FROM ({WORD_COUNT_BY_DOC_SQL})
) WHERE rank <= 20
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_DOC_SQL}),
held AS (SELECT word, count(*) AS held FROM c GROUP BY word),
scored AS (
  SELECT doc, word, count, count * ln(((SELECT count(*) FROM (SELECT DISTINCT doc FROM c)) + 1) / (held + 1)) AS score
  FROM c JOIN held USING (word)
)
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY score DESC, word))::INTEGER AS rank, word, count, score
FROM scored
QUALIFY rank <= 20
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY i))::INTEGER AS pos, word FROM (
  SELECT line_id, unnest(toks) AS word, unnest(range(len(toks))) AS i
  FROM (SELECT line_id, {duck_tokens('value')} AS toks FROM text_lines)
) WHERE word <> ''
"""

CORPUS_STATS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS lines,
       (SELECT coalesce(sum(count), 0) FROM c)::BIGINT AS tokens,
       (SELECT count(*) FROM c)::BIGINT AS distinct_words,
       (SELECT word FROM c ORDER BY count DESC, word LIMIT 1) AS top_word,
       (SELECT count FROM c ORDER BY count DESC, word LIMIT 1)::BIGINT AS top_count
"""

WORD_COUNT_PRODUCT_NAMES_SQL = (
    "SELECT word, count(*)::BIGINT AS count FROM ("
    + _duck_words("product_name", f"({NUTRITION_CLEAN_SQL})")
    + ") GROUP BY word"
)

WORD_PAIRS_SQL = f"""
WITH w AS (SELECT list_filter({duck_tokens('value')}, lambda x: x <> '') AS t FROM text_lines),
each AS (SELECT unnest(t[:-2]) AS word, unnest(t[2:]) AS next_word FROM w WHERE len(t) > 1),
pairs AS (SELECT word, next_word, count(*)::DOUBLE AS a FROM each GROUP BY ALL),
counts AS (
  SELECT word, next_word, a, sum(a) OVER (PARTITION BY word) AS r, sum(a) OVER (PARTITION BY next_word) AS c,
         (SELECT sum(a) FROM pairs) AS n
  FROM pairs
),
cells AS (
  SELECT word, next_word, a, r * c / n AS e,
         unnest([a, r - a, c - a, n - r - c + a]) AS x,
         unnest([r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n]) AS expected
  FROM counts
)
SELECT word, next_word, a::BIGINT AS count, 2 * sum(CASE WHEN x > 0 THEN x * ln(x / expected) ELSE 0 END) AS score
FROM cells GROUP BY word, next_word, a, e
HAVING a >= 5 AND a > e AND score >= 10.83
"""
