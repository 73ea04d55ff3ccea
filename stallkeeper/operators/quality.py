"""Data quality checks for constraints that a database would enforce but file storage does not."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sha2,
    when,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record, texts
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders.documents import lines, parse_orders
from stallkeeper.session import materialize
from stallkeeper.sources import landed

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named constraint on one table. `offenders` takes that table and all tables, and returns the violating rows."""

    name: str
    table: str
    offenders: Callable[[DataFrame, Tables], DataFrame]


def forbid(name: str, table: str, condition: Column) -> Rule:
    return Rule(name, table, lambda df, _: df.filter(condition))


def unique(name: str, table: str, column: str) -> Rule:
    """Build a rule that flags every row with a duplicate value in `column`. Nulls are ignored."""

    def find_duplicates(df: DataFrame, _: Tables) -> DataFrame:
        non_null_rows = df.dropna(subset=[column])
        duplicate_keys = (
            non_null_rows.groupBy(column)
            .count()
            .filter(col("count") > 1)
            .select(column)
        )
        return lookup_join(non_null_rows, duplicate_keys, column, "left_semi")

    return Rule(name, table, find_duplicates)


def foreign_key(name: str, table: str, column: str, parent_table: str) -> Rule:
    """Build a rule that flags rows whose non-null `column` value is missing from the same column in `parent_table`."""

    def find_orphans(df: DataFrame, tables: Tables) -> DataFrame:
        return lookup_join(
            df.dropna(subset=[column]),
            tables[parent_table].select(column),
            column,
            "left_anti",
        )

    return Rule(name, table, find_orphans)


def build_shop_rules() -> list[Rule]:
    """Return the validation rules for the tables from `prepare_tables_for_validation`."""
    return [
        foreign_key("history_order_fk", "history", "order_id", "orders"),
        foreign_key("shipment_order_fk", "shipments", "order_id", "orders"),
        foreign_key("message_order_fk", "messages", "order_id", "orders"),
        unique("pin_unique", "shipments", "tracking_pin"),
        unique("message_unique", "messages", "external_message_id"),
        unique("line_id_unique", "lines", "order_line_id"),
        forbid("sender_not_null", "messages", col("sender_id").isNull()),
        forbid("line_id_not_null", "lines", col("order_line_id").isNull()),
        forbid("status_length", "history", length("status") > 50),
        forbid("document_json", "documents", col("is_invalid")),
    ]


def prepare_tables_for_validation(
    orders: DataFrame, history: DataFrame, shipments: DataFrame, messages: DataFrame
) -> Tables:
    """Return the stored tables plus the order documents and lines, which are parsed once and shared by all rules."""
    documents = materialize(
        parse_orders(orders, "order_lines").select(
            "order_id",
            (col("raw_order_data").isNotNull() & ~col("is_json")).alias("is_invalid"),
            lines()["order_line_id"].alias("line_ids"),
        )
    )
    return {
        "orders": orders,
        "history": history,
        "shipments": shipments,
        "messages": messages,
        "documents": documents,
        "lines": documents.select(
            "order_id", explode("line_ids").alias("order_line_id")
        ),
    }


def constraint_violations(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Return the distinct (`rule`, `row_key`) violations, where `row_key` is the violating row's first column."""

    def evaluate_rule(rule: Rule) -> DataFrame:
        df = tables[rule.table]
        row_key = col(df.columns[0]).cast("string")
        return rule.offenders(df, tables).select(
            lit(rule.name).alias("rule"), row_key.alias("row_key")
        )

    return reduce(DataFrame.unionByName, map(evaluate_rule, rules)).distinct()


def violations_per_rule(violations: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Count violations per rule, including rules with no violations."""
    counts = (
        record(rule=rule.name, violations=count_if(col("rule") == rule.name))
        for rule in rules
    )
    return violations.agg(array(*counts).alias("counts")).select(inline("counts"))


def audit_json_files(files: DataFrame) -> DataFrame:
    """Return each landed JSON file's parse `verdict`, `records` count and the earlier file it duplicates (`copy_of`).

    Duplicates are detected by SHA-256 digest to avoid shuffling file bodies.
    """
    file_stats = materialize(
        landed.parse_json_files(files, landed.JSON_KINDS, texts("id")).select(
            "file_id",
            "kind",
            "verdict",
            coalesce_zero(array_size("records")).alias("records"),
            sha2("body", 256).alias("digest"),
        )
    )
    digest_groups = file_stats.groupBy("kind", "digest").agg(
        F.min("file_id").alias("first_id"), count("*").alias("copies")
    )
    joined = lookup_join(
        file_stats, digest_groups.filter(col("copies") > 1), ["kind", "digest"], "left"
    )
    original_file_id = when(col("first_id") < col("file_id"), col("first_id"))
    return joined.select(
        "file_id", "kind", "verdict", "records", original_file_id.alias("copy_of")
    )
