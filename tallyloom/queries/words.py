"""Queries on the text files in ``word_lines`` and on the pre-tokenized ``token_list``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import new_work_path
from tallyloom.jobs.lists import save_token_counts, save_token_groups
from tallyloom.jobs.word_index import build_index
from tallyloom.operators.custom import expand_rows
from tallyloom.operators.grouping import cogroup_in_pages
from tallyloom.operators.ordering import get_top_n
from tallyloom.plans import words
from tallyloom.plans.estimates import estimate_vocabulary_sizes
from tallyloom.plans.lines import profile_lines
from tallyloom.plans.topics import compute_topic_mixtures
from tallyloom.sources.tables import read_table, get_table_path

TOKENS_CTE = """
cut_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, ' +') THEN []
                   ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM word_lines
), token_rows AS (
    SELECT file_name, line_no, unnest(range(len(tokens)))::INT AS token_no, unnest(tokens) AS word
    FROM cut_lines
)"""

WORDS_CTE = f"""{TOKENS_CTE},
word_rows AS (SELECT * FROM token_rows WHERE word <> ''),
vocabulary AS (SELECT word, count(*) AS n FROM word_rows GROUP BY word)"""

_POSTINGS_CTE = f"""{WORDS_CTE},
file_words AS (
    SELECT word, file_name, count(*) AS n, min(line_no) AS first_line
    FROM word_rows GROUP BY word, file_name
)"""

_NEXT_WORDS_CTE = f"""{WORDS_CTE},
followed AS (
    SELECT word, lead(word) OVER (PARTITION BY file_name, line_no ORDER BY token_no) AS next_word
    FROM word_rows
), next_words AS (
    SELECT word, next_word, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
    FROM followed WHERE next_word IS NOT NULL GROUP BY word, next_word
)"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each space-separated token across all text files, including the empty token."""
    return words.count_words(
        words.explode_tokens(read_table(spark, tables_dir, "word_lines"))
    )


WORD_COUNT_SQL = (
    f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM token_rows GROUP BY word"
)


def flat_map_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per token, with its line number and position in the line."""
    return words.explode_tokens(read_table(spark, tables_dir, "word_lines"))


TOKEN_ROWS_SQL = f"WITH {TOKENS_CTE} SELECT * FROM token_rows"


def line_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each line's length, token count, first token, last two and comma-joined tokens."""
    return profile_lines(read_table(spark, tables_dir, "word_lines"))


LINE_TOKEN_PROFILE_SQL = f"""
WITH {TOKENS_CTE}
SELECT file_name, line_no, length(line)::INT AS n_chars, len(tokens)::INT AS n_tokens,
       tokens[1] AS first_token, tokens[-2] AS second_last_token, tokens[-1] AS last_token,
       replace(rtrim(line, ' '), ' ', ',') AS joined
FROM cut_lines
"""


def custom_row_expander(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word and its start offset in the line, using a Python generator."""

    def tokenize_with_offsets(line: str) -> Iterator[tuple[int, str]]:
        offset = 0
        for token in line.split(" "):
            if token:
                yield offset, token
            offset += len(token) + 1

    return expand_rows(
        read_table(spark, tables_dir, "word_lines"),
        "line",
        tokenize_with_offsets,
        schema="start_at int, word string",
        keep=["file_name", "line_no"],
    )


LOCATED_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT file_name, line_no,
       (sum(length(word) + 1) OVER (PARTITION BY file_name, line_no ORDER BY token_no)
        - length(word) - 1)::INT AS start_at,
       word
FROM token_rows QUALIFY word <> ''
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most frequent words, breaking ties in lexicographic order."""
    return get_top_n(_load_word_counts(spark, tables_dir), [F.desc("n"), "word"], 20)


TOP_WORDS_SQL = f"""
WITH {WORDS_CTE}
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS place, word, n
FROM vocabulary QUALIFY place <= 20
"""


def word_frequency_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative text coverage at each rank."""
    return words.rank_by_frequency(_load_word_counts(spark, tables_dir))


WORD_FREQUENCY_RANKING_SQL = f"""
WITH {WORDS_CTE}
SELECT word, n, row_number() OVER ranking AS place, sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM vocabulary WINDOW ranking AS (ORDER BY n DESC, word)
"""


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five keywords for each file, ranked by TF-IDF."""
    return words.extract_keywords(read_table(spark, tables_dir, "word_lines"), 5)


FILE_KEYWORDS_SQL = f"""
WITH {_POSTINGS_CTE}, scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT file_name) FROM word_lines)
                     / count(*) OVER (PARTITION BY word)) AS score
    FROM file_words
)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)::INT AS place,
       word, n, score
FROM scored QUALIFY place <= 5
"""


def inverted_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an inverted index of all files and return each word's posting list."""
    source_path = get_table_path(tables_dir, "word_lines")
    index = build_index(
        spark, source_path, new_work_path(spark, "word-index"), bucketed=True
    )
    return words.build_posting_lists(index)


INVERTED_WORD_INDEX_SQL = f"""
WITH {_POSTINGS_CTE}
SELECT word, sum(n)::BIGINT AS n, count(*) AS n_files,
       list(struct_pack(file_name, n, first_line) ORDER BY file_name) AS postings
FROM file_words GROUP BY word
"""


def word_postings_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's postings in pages of 1,000, to support lists too large for one row."""
    postings = {
        "postings": words.build_postings(read_table(spark, tables_dir, "word_lines"))
    }
    return cogroup_in_pages(
        postings, ["word"], F.struct("file_name", "n", "first_line"), 1000
    )


WORD_POSTINGS_PAGED_SQL = f"""
WITH {_POSTINGS_CTE}, paged AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY file_name) - 1) // 1000 AS page_no
    FROM file_words
)
SELECT word, page_no, list(struct_pack(file_name, n, first_line) ORDER BY file_name) AS postings
FROM paged GROUP BY word, page_no
"""

_SEARCH_QUERIES = [
    "vomoja",
    "bri buthutu nunoba",
    "fibrire seluwe fibrire",
    "Jaflira qqq",
]


def ranked_file_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten files for each of four search queries, ranked by BM25."""
    return words.rank_files_bm25(
        read_table(spark, tables_dir, "word_lines"), _SEARCH_QUERIES, 10
    )


RANKED_FILE_SEARCH_SQL = f"""
WITH {_POSTINGS_CTE}, terms AS (
    SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
    FROM (SELECT unnest({_SEARCH_QUERIES}) AS search)
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders,
           (SELECT count(DISTINCT file_name) FROM word_lines) AS files,
           sum(n) OVER (PARTITION BY file_name) / sum(n) OVER () AS length_share
    FROM file_words
), scored AS (
    SELECT search, file_name,
           sum(ln(1 + (files - holders + 0.5) / (holders + 0.5))
               * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length_share * files))) AS score
    FROM measured JOIN terms USING (word) GROUP BY search, file_name
)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, file_name)::INT
           AS place,
       file_name, score
FROM scored QUALIFY place <= 10
"""


def next_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bigrams within lines and compute their transition probabilities."""
    return words.count_bigrams(read_table(spark, tables_dir, "word_lines"))


NEXT_WORD_COUNTS_SQL = f"WITH {_NEXT_WORDS_CTE} SELECT * FROM next_words"


def word_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each word's centrality in the bigram graph with ten PageRank iterations."""
    return words.compute_word_centrality(
        read_table(spark, tables_dir, "word_lines"), iterations=10
    )


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE {_NEXT_WORDS_CTE}, links AS MATERIALIZED (
    SELECT word, next_word, share, 0 AS stuck FROM next_words
    UNION ALL
    SELECT word, word, 0, (word NOT IN (SELECT word FROM next_words))::INT FROM vocabulary
), scores AS (
    SELECT 0 AS step, word, 1 / count(*) OVER () AS score FROM vocabulary
    UNION ALL
    SELECT step + 1, next_word,
           0.85 * sum(score * share)
           + (0.15 + 0.85 * sum(sum(score * stuck)) OVER ()) / count(*) OVER ()
    FROM scores JOIN links USING (word) WHERE step < 10 GROUP BY step, next_word
)
SELECT word, score FROM scores WHERE step = 10
"""


def vocabulary_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each word's count in the text files with its count in the token list."""
    tokens = read_table(spark, tables_dir, "token_list").filter(F.col("word") != "")
    text_words = words.explode_words(
        read_table(spark, tables_dir, "word_lines").select("line")
    )
    one = F.lit(1)
    return words.compare_counts(
        text_words.withColumn("n", one),
        tokens.withColumn("n", one),
        "text_n",
        "token_n",
    )


VOCABULARY_COMPARE_SQL = f"""
WITH {WORDS_CTE}, listed AS (
    SELECT word, count(*) AS n FROM token_list WHERE word <> '' GROUP BY word
)
SELECT word, coalesce(vocabulary.n, 0) AS text_n, coalesce(listed.n, 0) AS token_n
FROM vocabulary FULL JOIN listed USING (word)
"""


def map_to_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each token in the token list to a (token, 1) pair for reducing or grouping by key."""
    return read_table(spark, tables_dir, "token_list").withColumn("one", F.lit(1))


MAP_TO_PAIR_SQL = "SELECT word, 1 AS one FROM token_list"


def token_counts_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and return the count of each token in the token list."""
    source_path = get_table_path(tables_dir, "token_list")
    return save_token_counts(spark, source_path, new_work_path(spark, "token-counts"))


TOKEN_COUNTS_SQL = "SELECT word, count(*) AS n FROM token_list GROUP BY word"


def token_groups_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the token list's (token, 1) pairs by key, save in four partitions and return them."""
    source_path = get_table_path(tables_dir, "token_list")
    return save_token_groups(
        spark, source_path, new_work_path(spark, "token-groups"), partitions=4
    )


TOKEN_GROUPS_SQL = "SELECT word, list(1) AS ones FROM token_list GROUP BY word"


def token_groups_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the token list's (token, 1) pairs by key, in pages of 1,000 values."""
    tokens = read_table(spark, tables_dir, "token_list")
    return cogroup_in_pages({"ones": tokens}, ["word"], F.lit(1), page_size=1000)


TOKEN_GROUPS_PAGED_SQL = """
SELECT word, page_no, list(1) AS ones
FROM (SELECT word, (row_number() OVER (PARTITION BY word) - 1) // 1000 AS page_no FROM token_list)
GROUP BY word, page_no
"""


def approx_vocabulary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count and approximate distinct word count, per file and overall."""
    return estimate_vocabulary_sizes(read_table(spark, tables_dir, "word_lines"))


def file_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit eight topics and return each file's topic mixture, dominant topic and its top words."""
    return compute_topic_mixtures(read_table(spark, tables_dir, "word_lines"), topics=8)


def _load_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.count_words(
        words.explode_words(read_table(spark, tables_dir, "word_lines"))
    )
