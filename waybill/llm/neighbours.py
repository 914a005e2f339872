"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes its most promising buckets, and the
candidates are ranked by exact cosine similarity. Scores are computed per bucket, and each task
emits only the top k per query. Skewed buckets are split into blocks of both queries and entries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from waybill.llm.arrays import concat_ranges, find_runs
from waybill.llm.cross_polytope import CrossPolytopeHash
from waybill.llm.sampling import bounded_sample
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

_SCORE_SCHEMA = "query_id long, vec_id long, score double"
_BATCH_ROWS = 512
_PROBE_CELLS = 2**22
_RERANK_CELLS = 2**20


@dataclass(frozen=True)
class VectorIndex:
    """Materialised vectors with their bucket in each hash table. See `build_index`."""

    _entries: DataFrame
    _hash: CrossPolytopeHash

    def probes_for_recall(
        self, k: int, recall: float = 0.98, sample_rows: int = 256
    ) -> int:
        """Estimate the minimum probes per table needed to reach the target `recall` at `k`.

        Recall is measured on at most `sample_rows` indexed vectors, whose true neighbours are found
        by brute force in one pass over the index.
        """
        dims = self._hash.dimensions
        sample = bounded_sample(self._entries, sample_rows, "id").toArrow()

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(sample, pa.table(batch), k, dims).to_batches()

        ground_truth = _rank_top_k(
            self._entries.mapInArrow(brute_force_search, _SCORE_SCHEMA), k
        )
        neighbours = self._entries.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        )
        targets = neighbours.select("query_id", "buckets").collect()
        queries = dict(
            zip(sample["id"].to_pylist(), _to_scaled_matrix(sample["vector"], dims))
        )
        limit, hit_ranks = 64, []
        while len(hit_ranks) < recall * len(targets):
            probed = {
                i: self._hash.probes(vector[None], limit)[0]
                for i, vector in queries.items()
            }
            hits = [
                (probed[i] == np.array(buckets)[:, None]).any(axis=0)
                for i, buckets in targets
            ]
            limit, hit_ranks = 4 * limit, sorted(
                hit.argmax() + 1 for hit in hits if hit.any()
            )
        return int(hit_ranks[math.ceil(recall * len(targets)) - 1]) if hit_ranks else 1

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        block_rows: int = 2048,
    ) -> DataFrame:
        """Return the top `k` matches per `(vec_id, embedding)` as `query_id, rank, vec_id, score`.

        A query never matches its own id, and ties go to the smaller id. `probes` is the number of
        buckets probed per table and defaults to `probes_for_recall`. Queries with fewer than `k`
        matches are retried with more probes until they have `k` or all buckets have been searched.
        Queries are validated and deduplicated like indexed rows. Each task holds about `block_rows`
        rows from each side.
        """
        probes = probes or self.probes_for_recall(k)
        pending = _get_valid_vectors(queries)
        entries, results = self._first_copies(k + 1), None
        while True:
            matches = snapshot(self._visit(entries, pending, k, probes, block_rows))
            if probes < 2**self._hash.bits:
                complete_ids = matches.where(col("rank") == k).select("query_id")
                pending = snapshot(
                    pending.join(complete_ids.toDF("id"), "id", "left_anti")
                )
            if probes >= 2 ** self._hash.bits or pending.isEmpty():
                return matches if results is None else results.union(matches)
            complete = matches.join(complete_ids, "query_id", "left_semi")
            results = complete if results is None else results.union(complete)
            probes = 8 * probes

    def _first_copies(self, max_copies: int) -> DataFrame:
        """Keep the `max_copies` smallest ids per distinct vector, as ties go to the smaller id.

        Duplicates are identified by a 128-bit digest, and each task shuffles at most `max_copies`
        ids per digest.
        """
        digest = struct(
            *[xxhash64(lit(salt), "vector").alias(salt) for salt in ("a", "b")]
        )
        entries = self._entries.withColumn("digest", digest)
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
        numbered = entries.select(
            "digest", col("id").alias("last"), row_number.alias("copy")
        )
        cutoff_ids = snapshot(numbered.where(col("copy") == max_copies).drop("copy"))
        joined = lookup_join(entries, cutoff_ids, ["digest"], "left")
        return joined.where(col("id") <= coalesce("last", "id")).drop("digest", "last")

    def _visit(
        self,
        entries: DataFrame,
        queries: DataFrame,
        k: int,
        probes: int,
        block_rows: int,
    ) -> DataFrame:
        dims = self._hash.dimensions
        hashed = snapshot(
            queries.withColumn("buckets", _hash_to_buckets(self._hash, probes))
        )
        combined = entries.withColumn("is_query", lit(False)).unionByName(
            hashed.withColumn("is_query", lit(True))
        )
        rows = combined.select(
            "id", "vector", "is_query", explode("buckets").alias("bucket")
        )

        is_query = col("is_query")
        block_counts = rows.groupBy("bucket").agg(
            ceil(count_if(is_query) / block_rows).alias("query_blocks"),
            ceil(count_if(~is_query) / block_rows).alias("entry_blocks"),
        )
        skewed = snapshot(
            block_counts.where(greatest("query_blocks", "entry_blocks") > 1)
        )
        rows = lookup_join(rows, skewed, ["bucket"], "left")
        for side, is_side in (("query", is_query), ("entry", ~is_query)):
            count = greatest(col(f"{side}_blocks"), lit(1))
            salt = array(pmod(xxhash64("id"), count))
            all_salts = sequence(lit(0), count - 1)
            rows = rows.withColumn(
                f"{side}_block", explode(when(is_side, salt).otherwise(all_salts))
            )

        def score_block(block: pa.Table) -> pa.Table:
            query_mask = block["is_query"].to_numpy()
            return _find_top_k(
                block.filter(query_mask), block.filter(~query_mask), k, dims
            )

        blocks = rows.groupBy("bucket", "query_block", "entry_block")
        return _rank_top_k(blocks.applyInArrow(score_block, _SCORE_SCHEMA), k)


def build_index(
    vectors: DataFrame, tables: int = 8, bucket_rows: int = 256, seed: int = 0
) -> VectorIndex:
    """Build an LSH index of `(vec_id, embedding)` rows, with about `bucket_rows` rows per bucket.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest
    vector. Empty input produces an index that returns no matches. Other columns are ignored.
    """
    valid = _get_valid_vectors(vectors)
    count, max_length = valid.agg(F.count("*"), F.max(size("vector"))).first()
    dimensions = 2 ** ((max_length or 1) - 1).bit_length()
    bits = max(dimensions.bit_length(), (count // bucket_rows).bit_length())
    hasher = CrossPolytopeHash(dimensions, tables, bits, seed)
    return VectorIndex(
        snapshot(valid.withColumn("buckets", _hash_to_buckets(hasher, 1))), hasher
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid `(id, vector)` per id. Only vectors with duplicate ids are shuffled."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    embeddings = vectors.select(col("vec_id").cast("long").alias("id"), "embedding")
    rows = embeddings.where(col("id").isNotNull() & is_valid).toDF("id", "vector")
    duplicates = snapshot(
        embeddings.groupBy("id").count().where(col("count") > 1).select("id")
    )
    if duplicates.isEmpty():
        return rows
    deduped = (
        lookup_join(rows, duplicates, ["id"], "left_semi")
        .groupBy("id")
        .agg(F.min("vector"))
    )
    return lookup_join(rows, duplicates, ["id"], "left_anti").union(deduped)


def _hash_to_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    chunk_rows = max(1, min(_BATCH_ROWS, _PROBE_CELLS // (probes * hasher.dimensions)))

    @arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), chunk_rows):
                matrix = _to_scaled_matrix(
                    vectors.slice(start, chunk_rows), hasher.dimensions
                )
                buckets = hasher.probes(matrix[:, : hasher.dimensions], probes)
                yield pa.array(
                    list(buckets.reshape(len(matrix), -1)), pa.list_(pa.int64())
                )

    return compute_buckets("vector")


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, min_dims: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least `min_dims` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when computing its norm.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_top_k(queries: pa.Table, entries: pa.Table, k: int, dims: int) -> pa.Table:
    """Return the `k` most similar entries for each query.

    A matrix product shortlists the top `k`, allowing for rounding error. Only the shortlist is
    rescored by `_cosine_similarities`, so a pair has the same score in every bucket and duplicate
    vectors tie exactly.
    """
    query_vecs = _to_unit_vectors(queries["vector"], dims)
    entry_vecs = _to_unit_vectors(entries["vector"], dims)
    query_ids = queries["id"].to_numpy()
    entry_ids = entries["id"].to_numpy()
    approx_scores = query_vecs @ entry_vecs.T
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    cutoff = (
        np.partition(approx_scores, -k, axis=1)[:, [-k]] if len(entry_ids) > k else -2
    )
    rows, columns = np.nonzero(approx_scores >= cutoff - 4 * dims * np.finfo(float).eps)
    scores = _cosine_similarities(query_vecs, rows, entry_vecs, columns)
    order = np.lexsort((entry_ids[columns], -scores, rows))
    starts, counts = find_runs(rows)
    top = order[concat_ranges(starts, np.minimum(counts, k))]
    return pa.table(
        {
            "query_id": query_ids[rows[top]],
            "vec_id": entry_ids[columns[top]],
            "score": scores[top],
        }
    )


def _to_unit_vectors(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """L2-normalise each vector and return its first `dims` components."""
    matrix = _to_scaled_matrix(vectors, dims)
    return matrix[:, :dims] / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products for pairs of unit vectors, using a deterministic summation order."""
    scores = np.empty(len(left_indices))
    chunk_rows = max(1, _RERANK_CELLS // left.shape[1])
    for start in range(0, len(left_indices), chunk_rows):
        pairs = slice(start, start + chunk_rows)
        scores[pairs] = (left[left_indices[pairs]] * right[right_indices[pairs]]).sum(
            axis=1
        )
    return scores


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query. Spark also applies the limit pre-shuffle."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.withColumn("rank", dense_rank().over(nearest_first)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
