"""Full-text search with BM25 ranking over a persisted inverted index.

The index is a single Parquet table with one posting per (word, document), sorted by word so that a query can skip most
of the data. Document length is denormalized into each posting, so queries never join the source documents. Range
partitioning spreads the postings of very common words across tasks and files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.counters import Counters
from logloom.functions import ColumnOrName, with_column_evaluated_once
from logloom.operators.ordering import top_k_per_group
from logloom.operators.skew import broadcast_if_small, lookup_join
from logloom.sinks import write_table

# Maximum number of distinct words to push down as a scan filter. More would read most of the index anyway, so a semi
# join is used instead.
MAX_PUSHED_WORDS = 2000

_TOTALS = "_totals.json"
_POSTINGS = "word string, document bigint, occurrences bigint, length int"


def _words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0), F.lower
    )


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    saturation: float = 1.2
    length_weight: float = 0.75

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_weight <= 1:
            raise ValueError(
                "the saturation must not be negative, and the length weight must lie between 0 and 1"
            )


@dataclass(frozen=True)
class InvertedIndex:
    """A ``postings`` table with total counts of ``documents`` and ``words``. Documents without words are excluded."""

    postings: DataFrame
    documents: int
    words: int

    @classmethod
    def build(cls, df: DataFrame, key: str, text: str, path: str) -> InvertedIndex:
        """Index documents with unique numeric keys, overwriting any existing index. The totals file is written last."""
        tokenized_df = with_column_evaluated_once(df, "_words", _words(text))
        doc_id = F.col(key).cast("bigint").alias("document")
        doc_length = F.size("_words").alias("length")
        postings = (
            tokenized_df.select(
                doc_id, doc_length, F.posexplode("_words").alias("place", "word")
            )
            .groupBy("word", "document", "length")
            .agg(
                F.count("*").alias("occurrences"),
                F.bool_or(F.col("place") == 0).alias("is_first"),
            )
            .repartitionByRange("word", "document")
            .sortWithinPartitions("word", "document")
        )
        totals = Counters(documents=F.count_if("is_first"), words=F.sum("occurrences"))
        write_table(totals.watch(postings).drop("is_first"), path, replace=True)
        storage.write_settings(df.sparkSession, f"{path}/{_TOTALS}", totals.read())
        return cls.open(df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load the index at ``path``. Fails if its build did not complete."""
        totals = storage.read_settings(spark, f"{path}/{_TOTALS}")
        return cls(spark.read.schema(_POSTINGS).parquet(path), **totals)

    def search(
        self, queries: DataFrame, results: int = 10, params: BM25Params = BM25Params()
    ) -> DataFrame:
        """For each distinct ``search_text``, return the top-ranked documents that contain any of its words.

        Each row has the 1-based rank (``place``), the ``document``, its ``relevance`` and the query's ``hit_count``.
        Scores are compared to nine decimal places, with ties broken by the lower key. Each task emits only its top hits
        and a count, so a query that matches every document does not overload a single task.
        """
        if results < 1:
            raise ValueError("at least one result must be asked for")
        scratch = storage.ScratchDirectory(queries.sparkSession)
        distinct_words = F.explode(F.array_distinct(_words("search_text"))).alias(
            "word"
        )
        query_terms = scratch.keep(
            queries.select("search_text")
            .distinct()
            .select("search_text", distinct_words)
        )
        postings = self._postings_of(query_terms.select("word").distinct())
        idf = F.log(1 + (self.documents - F.count("*") + 0.5) / (F.count("*") + 0.5))
        term_idfs = postings.groupBy("word").agg(idf.alias("rarity"))
        weighted_terms = broadcast_if_small(
            query_terms.join(term_idfs, "word"), store=True
        )

        relative_length = F.col("length") / (
            self.words / self.documents if self.documents else 1
        )
        norm = params.saturation * (
            1 - params.length_weight + params.length_weight * relative_length
        )
        term_score = (
            F.col("rarity")
            * (params.saturation + 1)
            * F.col("occurrences")
            / (F.col("occurrences") + norm)
        )
        by_query_doc = postings.join(weighted_terms, "word").groupBy(
            "search_text", "document"
        )
        hits = scratch.keep(by_query_doc.agg(F.sum(term_score).alias("relevance")))
        top_hits = top_k_per_group(
            hits,
            "search_text",
            [F.round("relevance", 9).desc(), F.col("document")],
            results,
        )
        counts = hits.groupBy("search_text").agg(F.count("*").alias("hit_count"))
        return top_hits.join(counts, "search_text").select(
            "search_text", "place", "document", "relevance", "hit_count"
        )

    def _postings_of(self, words: DataFrame) -> DataFrame:
        pushdown_words = [word for (word,) in words.take(MAX_PUSHED_WORDS + 1)]
        if len(pushdown_words) > MAX_PUSHED_WORDS:
            return lookup_join(self.postings, words, "word", "left_semi")
        return self.postings.filter(F.col("word").isin(pushdown_words))
