"""Column profiles and owner and breed statistics for the dog register. Strings are always compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibblefit.domain import AGE_CLASS, DOG_COUNT, OWNER, REPORTED_BREEDS
from kibblefit.functions.breeds import pure_breed, purebred_counts, purebred_percentages
from kibblefit.functions.expressions import percent
from kibblefit.jobs.register import enrich_dogs
from kibblefit.operators.joins import add_group_counts, count_by
from kibblefit.operators.profile import profile_columns
from kibblefit.operators.ranking import (
    first_n_by_key,
    find_frequent_keys,
    top_n_per_group,
)
from kibblefit.operators.sizing import checkpoint_and_measure
from kibblefit.operators.summary import summarize_counts
from kibblefit.plans.dogs.inputs import read_dogs, read_labelled_dogs, read_owned_dogs


def dog_register_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each register column's data type and its row, null and distinct counts."""
    return profile_columns(read_dogs(spark, tables), key="entry_id")


def dog_register_preview(
    spark: SparkSession, tables: str, n_rows: int = 20
) -> DataFrame:
    """Return the first ``n_rows`` records by ``entry_id``, independent of the table's physical layout."""
    return first_n_by_key(read_dogs(spark, tables), "entry_id", n_rows)


def dogs_per_owner(spark: SparkSession, tables: str) -> DataFrame:
    """Count dogs per owner. Dogs with a null owner form one group."""
    return count_by(read_dogs(spark, tables), [OWNER], DOG_COUNT)


def owner_count_joinback(spark: SparkSession, tables: str) -> DataFrame:
    """Return each dog that has an owner, enriched with that owner's dog count.

    The birth year is renamed to ``gj`` and the count column is ``anzahl``. Rows for hot keys, such as shelters,
    remain distributed across partitions regardless of skew.
    """
    return enrich_dogs(read_dogs(spark, tables), "entry_id")


def group_counts_attached(spark: SparkSession, tables: str) -> DataFrame:
    """Add dog counts by owner, by breed and by both to each row. Null keys form their own group."""
    group_keys = {
        "n_same_owner": [OWNER],
        "n_same_breed": ["rasse1"],
        "n_same_both": [OWNER, "rasse1"],
    }
    return add_group_counts(
        read_dogs(spark, tables).select("entry_id", OWNER, "rasse1"),
        group_keys,
        spread_by=["entry_id"],
    )


def owner_count_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the owner's dog count with one observation per dog rather than per owner. The mean is at least 1.

    Returns one row with the exact count, mean, sample standard deviation, min, max and quartiles.
    """
    summary_df = summarize_counts(
        _aggregate_household_sizes(spark, tables), [], DOG_COUNT, "n_dogs"
    )
    return summary_df.withColumnRenamed("n_values", "n_dogs")


def household_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return owner and dog counts by household size (dogs per owner), with their percentages of the totals."""
    household_sizes = checkpoint_and_measure(
        _aggregate_household_sizes(spark, tables),
        n_owners=F.sum("n_owners"),
        n_dogs=F.sum("n_dogs"),
    )
    pct_columns = {"owner_pct": "n_owners", "dog_pct": "n_dogs"}
    return household_sizes.rows.withColumns(
        {
            pct_col: percent(
                F.col(count_col), F.lit(household_sizes.figures[count_col])
            )
            for pct_col, count_col in pct_columns.items()
        }
    )


def purebred_shares_all_breeds(spark: SparkSession, tables: str) -> DataFrame:
    """Return each breed's dog count, purebred count and purebred percentage of the whole register.

    A dog is purebred if it lists exactly one breed, primary or secondary, and that breed has no mixed-breed marker.
    """
    dogs_df = read_dogs(spark, tables)
    breeds = F.array("rasse1", F.nullif(F.col("rasse2"), F.col("rasse1")))
    return (
        dogs_df.select(
            pure_breed().isNotNull().alias("is_pure"), F.explode(breeds).alias("breed")
        )
        .filter(F.col("breed").isNotNull())
        .groupBy("breed")
        .agg(F.count("*").alias("n_named"), F.count_if("is_pure").alias("n_purebred"))
        .withColumn(
            "purebred_pct",
            percent(F.col("n_purebred"), dogs_df.agg(F.count("*")).scalar()),
        )
    )


def purebred_share_by_household_size(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each reported breed's purebred percentage by household size (dogs per owner)."""
    owner_counts_df = (
        read_owned_dogs(spark, tables)
        .groupBy(OWNER)
        .agg(F.count("*").alias(DOG_COUNT), *purebred_counts())
    )
    purebred_sums = (
        F.sum(f"n_{breed_key}").alias(f"n_{breed_key}") for breed_key in REPORTED_BREEDS
    )
    household_sizes_df = owner_counts_df.groupBy(DOG_COUNT).agg(
        F.sum(DOG_COUNT).alias("n_dogs"), *purebred_sums
    )
    return household_sizes_df.select(
        DOG_COUNT, "n_dogs", *purebred_percentages(F.col("n_dogs"))
    )


def top_breeds_by_age_class(
    spark: SparkSession, tables: str, n_breeds: int = 5
) -> DataFrame:
    """Return the top ``n_breeds`` pure breeds per age class, with their percentage of all dogs in that class.

    This is the relationship the age network is meant to learn. Ties are broken by breed name.
    """
    dogs_df = read_labelled_dogs(spark, tables).withColumn("breed", pure_breed())
    counts_df = count_by(dogs_df, [AGE_CLASS, "breed"], "n_purebred")
    class_sizes_df = counts_df.groupBy(AGE_CLASS).agg(
        F.sum("n_purebred").alias("n_dogs")
    )
    # Rank mixed breeds last and drop them afterwards so that both uses of counts_df share one scan.
    sort_order = [F.col("breed").isNull(), F.desc("n_purebred"), F.asc("breed")]
    top_breeds_df = top_n_per_group(
        counts_df, sort_order, n_breeds, by=[AGE_CLASS]
    ).dropna(subset="breed")
    purebred_pct = percent(F.col("n_purebred"), F.col("n_dogs")).alias("purebred_pct")
    return top_breeds_df.join(class_sizes_df, AGE_CLASS).select(
        AGE_CLASS, "place", "breed", "n_purebred", purebred_pct
    )


def distinct_owners_by_breed(spark: SparkSession, tables: str) -> DataFrame:
    """Return each primary breed's dog count and approximate distinct owner count (standard error under 2%)."""
    approx_owner_count = F.approx_count_distinct(OWNER, rsd=0.02)
    return (
        read_dogs(spark, tables)
        .groupBy("rasse1")
        .agg(F.count("*").alias("n_dogs"), approx_owner_count.alias("n_owners"))
    )


def frequent_owners(
    spark: SparkSession, tables: str, min_fraction: float = 0.001
) -> DataFrame:
    """Find owners, such as shelters and breeders, with at least ``min_fraction`` of all owned dogs.

    These heavy hitters dominate any statistic computed per dog. The returned counts are exact.
    """
    return find_frequent_keys(read_dogs(spark, tables), OWNER, min_fraction).toDF(
        OWNER, DOG_COUNT, "n_owned"
    )


def _aggregate_household_sizes(spark: SparkSession, tables: str) -> DataFrame:
    owner_counts_df = count_by(read_owned_dogs(spark, tables), [OWNER], DOG_COUNT)
    return owner_counts_df.groupBy(DOG_COUNT).agg(
        F.count("*").alias("n_owners"), F.sum(DOG_COUNT).alias("n_dogs")
    )
