"""Sample a corpus to target token shares on several margins at once, using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of, for example, source, language and topic. Raking rescales
the weights one margin at a time until the expected token counts match the targets on all margins. Weights act as
sampling probabilities, so their effect is capped at 1, and other cells in the category make up any shortfall.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibblefit.llm.batches import (
    Batches,
    Columns,
    clean_text,
    map_batches,
    iter_text_blocks,
)
from kibblefit.llm.corpus import doc_id, stored, text_key, uniform
from kibblefit.llm.tokenizing import id_table, cache_per_worker, pretokenize
from kibblefit.llm.topics import assign_topics, vocabulary_sketches
from kibblefit.operators.joins import lookup_join
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure
from kibblefit.session import get_max_collect_bytes

# Either relative weights by category, or an exponent applied to each category's token count to get its weight.
Target = Mapping[Any, float] | float
Targets = Mapping[str, Target]

_TOLERANCE = 1e-6
_MAX_WEIGHT = 1e12


def sample_to_targets(
    df: DataFrame,
    targets: Targets,
    token_share: float,
    *,
    seed: int = 0,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``kept`` flag to ``df`` (doc_id, n_tokens and one column per target).

    In expectation, kept rows contain ``token_share`` of all tokens, distributed on each margin according to its target.
    Null is a regular category. Categories missing from the weights are not sampled, and those with too few tokens are
    kept in full; sampling is without replacement. If margins conflict, the last is matched most closely. Rows without
    tokens use their cell's probability. Sampling hashes doc_id, so retries and duplicate rows get the same result.
    Existing ``probability`` and ``kept`` columns are overwritten, and empty input yields an empty result.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError(
            "mixing needs a margin, and a share of the tokens between 0 and 1"
        )
    margins = {
        f"margin_{index}": target for index, target in enumerate(targets.values())
    }
    categories = [
        F.col(column).alias(margin) for column, margin in zip(targets, margins)
    ]
    keyed = df.select(*categories, "doc_id", "n_tokens", F.struct("*").alias("row"))
    tokens = F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("tokens")
    cells = checkpoint_and_measure(
        keyed.groupBy(*margins).agg(tokens), total=F.sum("tokens")
    )
    budget = token_share * (cells.figures["total"] or 0)
    rake = (
        _rake_in_memory
        if cells.n_bytes <= get_max_collect_bytes(df.sparkSession)
        else _rake_by_joins
    )
    weights = rake(cells, margins, budget, token_share, max_sweeps)
    weighted = lookup_join(
        keyed, weights, list(margins), spread_by=["doc_id"], match_nulls=True
    )
    probability = F.least("weight", F.lit(1.0))
    row = (
        F.col("row")
        .withField("probability", probability)
        .withField("kept", uniform(seed, "doc_id") < probability)
    )
    return weighted.select(row.alias("row")).select("row.*")


def build_document_profiles(
    docs: DataFrame, tokenizer: str, n_topics: int = 8
) -> DataFrame:
    """Return the per-document inputs for mixing: doc_id, text_key, source, lang, n_tokens and a learned topic.

    ``tokenizer`` is a JSON definition. A null or empty text has no tokens but is still assigned a topic.
    """
    get_id_table = cache_per_worker(docs.sparkSession, id_table, tokenizer)

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            words = pretokenize(block["text"])
            yield *block.drop_columns("text").columns, np.diff(
                get_id_table().spell(words)[1]
            ), vocabulary_sketches(words)

    texts = docs.select(
        doc_id(), text_key(), "source", "lang", clean_text("text").alias("text")
    )
    schema = "doc_id long, text_key long, source string, lang string, n_tokens long, sketch binary"
    profiles = stored(map_batches(texts, profile_batches, schema), "profiles")
    return profiles.withColumn("topic", assign_topics(profiles, n_topics)).drop(
        "sketch"
    )


def _rake_in_memory(
    cells: SizedFrame, margins: Targets, budget: float, start: float, sweeps: int
) -> SizedFrame:
    """Fit each cell's ``weight`` on the driver. ``cells`` must be small enough to collect."""
    table = cells.rows.toArrow().sort_by([(margin, "ascending") for margin in margins])
    tokens = table["tokens"].to_numpy()
    token_targets = []
    for margin, target in margins.items():
        encoded = (
            table[margin].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        codes = encoded.indices.to_numpy()
        available = np.bincount(codes, tokens)
        explicit_shares = (
            [target.get(name, 0) for name in encoded.dictionary.to_pylist()]
            if isinstance(target, Mapping)
            else None
        )
        shares = (available > 0) * (
            np.maximum(available, 1) ** target
            if explicit_shares is None
            else np.array(explicit_shares, float)
        )
        token_targets.append(
            (codes, np.minimum(available, budget * shares / (shares.sum() or 1)))
        )

    weights = np.full(len(tokens), float(start))
    for _ in range(sweeps):
        previous_probs = np.minimum(weights, 1)
        for codes, token_target in token_targets:
            expected = np.bincount(codes, tokens * np.minimum(weights, 1))
            factors = np.divide(
                token_target,
                expected,
                out=np.ones(len(token_target)),
                where=expected > 0,
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        if (
            np.abs(np.minimum(weights, 1) - previous_probs) @ tokens
            <= _TOLERANCE * budget
        ):
            break
    return cells.bounding(
        cells.rows.sparkSession.createDataFrame(
            table.append_column("weight", [weights])
        )
    )


def _rake_by_joins(
    cells: SizedFrame, margins: Targets, budget: float, start: float, sweeps: int
) -> SizedFrame:
    """Fit each cell's ``weight`` with aggregates and joins. Scales to many cells, such as one source per web host."""
    token_targets = {
        margin: _compute_token_targets(cells.rows, margin, target, budget)
        for margin, target in margins.items()
    }
    probability = F.least("weight", F.lit(1.0))
    cells = cells.bounding(cells.rows.withColumn("weight", F.lit(float(start))))
    for _ in range(sweeps):
        df = cells.rows.withColumn("before", probability)
        for margin, token_target in token_targets.items():
            expected = df.groupBy(margin).agg(
                F.sum(F.col("tokens") * probability).alias("expected")
            )
            expected = lookup_join(
                expected, token_target, [margin], spread_by=[margin], match_nulls=True
            )
            factors = checkpoint_and_measure(
                expected.select(
                    margin, F.try_divide("goal", "expected").alias("factor")
                )
            )
            df = lookup_join(
                df, factors, [margin], spread_by=list(margins), match_nulls=True
            )
            weight = F.least(
                F.col("weight") * F.coalesce("factor", F.lit(1.0)), F.lit(_MAX_WEIGHT)
            )
            token_delta = F.sum(F.abs(probability - F.col("before")) * F.col("tokens"))
            cells = checkpoint_and_measure(
                df.withColumn("weight", weight).drop("factor"), moved=token_delta
            )
            df = cells.rows
        if (cells.figures["moved"] or 0) <= _TOLERANCE * budget:
            break
    return cells


def _compute_token_targets(
    cells: DataFrame, margin: str, target: Target, budget: float
) -> SizedFrame:
    """Return the token target for each category of a margin: its share of the budget, capped at what is available."""
    available = F.col("held")
    categories = cells.groupBy(margin).agg(F.sum("tokens").alias("held"))
    share = F.when(
        available > 0, _target_share(F.col(margin), available, target)
    ).otherwise(0.0)
    shares = checkpoint_and_measure(
        categories.withColumn("share", share), total=F.sum("share")
    )
    token_target = F.least(
        available, budget * F.col("share") / (shares.figures["total"] or 1)
    )
    return shares.bounding(shares.rows.select(margin, token_target.alias("goal")))


def _target_share(category: Column, available: Column, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return available**target
    return F.coalesce(
        *(
            F.when(category.eqNullSafe(name), float(share))
            for name, share in target.items()
        ),
        F.lit(0.0),
    )
