"""Data quality checks on the stored snapshots and the run calendar."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import calendar, identity, quality
from rooftally.sources.inputs import Inputs


def run_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city's daily runs as finished, empty, interrupted or missed."""
    inputs = Inputs(spark, data_dir)
    return calendar.audit_calendar(inputs.listings, inputs.runs)


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each snapshot column per day."""
    inputs = Inputs(spark, data_dir)
    return quality.column_profile(inputs.listings, inputs.runs)


def snapshot_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with invalid or mutually inconsistent values."""
    inputs = Inputs(spark, data_dir)
    return quality.broken_rules(inputs.listings, inputs.runs, inputs.districts)


def community_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each community to a canonical spelling so that its price history is not split across variants."""
    return identity.canonicalize_community_names(Inputs(spark, data_dir).listings)
