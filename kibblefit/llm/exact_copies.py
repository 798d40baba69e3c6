"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an id that is checked for hash
collisions, and a document is represented by its recipe: the ordered list of its chunk ids. Two texts are equal if
and only if their recipes are. Text is shuffled once, as size-bounded chunks that each task has already
deduplicated; later stages shuffle only the recipes, which are about 1% of the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.corpus import ROW_KEY, doc_id, filter_kept_documents, text_key
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import checkpoint_and_measure

# A clause ends at the next period or newline, or after 256 characters. An empty text is one empty clause.
_CLAUSE_PATTERN = r"[^.\n]{1,256}+[.\n]?|[.\n]|^"
_MAX_CLAUSES_PER_CHUNK = 128


def find_exact_duplicates(
    docs: DataFrame, clauses_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Return one row per input row with doc_id, keep_id, group_size, kept, text_sha256 and text_key.

    Texts are compared in full without normalization, and null is treated as empty. Among equal texts, the row with
    the largest doc_id is kept; null ids rank lowest. Duplicate rows all count toward ``group_size``, but at most one
    of them is kept. Empty input gives an empty result.

    ``clauses_per_chunk`` is the mean chunk size. Neither it nor ``fingerprint_bits`` affects the result.
    """
    recipes = checkpoint_and_measure(
        build_chunk_recipes(docs, clauses_per_chunk, fingerprint_bits)
    ).rows
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    duplicate_groups = checkpoint_and_measure(groups.filter(F.col("group_size") > 1))
    group_sizes = duplicate_groups.rows.select("recipe", "group_size")
    joined = lookup_join(
        recipes,
        duplicate_groups,
        ["recipe"],
        spread_by=["doc_id"],
        how="left",
        key_counts=group_sizes,
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "n_rows").alias("group_size"),
        (keep_id.eqNullSafe(F.col("doc_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def build_chunk_recipes(
    docs: DataFrame, clauses_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Compute the ``recipe``, ``text_sha256`` and row count ``n_rows`` for each distinct (doc_id, text).

    A chunk id consists of its ``fingerprint`` and a ``variant`` that disambiguates fingerprint collisions.
    """
    texts = docs.select(doc_id(), F.coalesce("text", F.lit("")).alias("text"))
    hashed_texts = texts.select(
        "doc_id", text_key(), F.sha2("text", 256).alias("text_sha256"), "text"
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
    chunks = split_into_chunks(hashed_texts, clauses_per_chunk).withColumn(
        "fingerprint", fingerprint
    )
    variants = checkpoint_and_measure(_resolve_fingerprint_collisions(chunks))
    resolved_chunks = lookup_join(
        chunks,
        variants,
        ["fingerprint", "chunk"],
        spread_by=["doc_id", "place"],
        how="left",
    )
    entry = F.struct(
        "place",
        F.struct("fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")).alias(
            "id"
        ),
    )
    return resolved_chunks.groupBy(*ROW_KEY, "text_sha256").agg(
        F.sort_array(F.collect_set(entry))["id"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("n_rows"),
    )


def split_into_chunks(texts: DataFrame, clauses_per_chunk: int) -> DataFrame:
    """Explode the non-null ``text`` column into one row per ``chunk``, with its zero-based position in ``place``.

    A chunk starts at every clause whose hash is divisible by ``clauses_per_chunk``, so an edit does not affect chunk
    boundaries beyond the next such clause.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    clauses = F.col("clauses")
    starts = F.col("starts")

    def mark_chunk_start(clause: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | (F.xxhash64(clause) % clauses_per_chunk == 0), index
        )

    def build_chunks(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(clauses))
        max_clauses = F.lit(_MAX_CLAUSES_PER_CHUNK)
        return F.transform(
            F.sequence(start, end - 1, max_clauses),
            lambda offset: F.concat_ws(
                "", F.slice(clauses, offset + 1, F.least(max_clauses, end - offset))
            ),
        )

    # Wrap each step in a single-row explode so the optimizer cannot inline it into the next step's lambdas.
    return (
        texts.select(
            *other_columns,
            F.explode(
                F.array(F.regexp_extract_all("text", F.lit(_CLAUSE_PATTERN), 0))
            ).alias("clauses"),
        )
        .withColumn(
            "starts",
            F.explode(F.array(F.array_compact(F.transform(clauses, mark_chunk_start)))),
        )
        .select(
            *other_columns,
            F.posexplode(F.flatten(F.transform(starts, build_chunks))).alias(
                "place", "chunk"
            ),
        )
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint, and give all but the first a ``variant`` starting at 1."""
    collisions = (
        chunks.groupBy("fingerprint")
        .agg(F.collect_set("chunk").alias("chunks"))
        .filter(F.size("chunks") > 1)
    )
    variants = collisions.select(
        "fingerprint", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )
    return variants.filter(F.col("variant") > 0)
