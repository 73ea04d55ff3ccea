"""Data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.plans import upkeep
from stallkeeper.queries import DEFAULT_AS_OF, DataSource, create_temp_warehouse


def constraint_violations(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows that violate a foreign key, unique, not-null or length constraint."""
    warehouse = create_temp_warehouse(spark, data)
    upkeep.check_constraints(warehouse, as_of)
    return warehouse.read("constraint_violations")


def landed_json_audit(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each landed JSON file is parseable, has the expected structure and is not a duplicate."""
    return upkeep.audit_landed_json(create_temp_warehouse(spark, data), as_of)
