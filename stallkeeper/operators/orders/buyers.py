"""Buyer analytics: distinct buyers by month and province, and identity resolution of accounts into households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from stallkeeper.functions.text import is_non_empty
from stallkeeper.functions.times import utc_month
from stallkeeper.operators.core.graph import connected_components
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders.documents import (
    customer_email,
    customer_id,
    parse_orders,
    shipping_address,
)
from stallkeeper.session import materialize

_SUBTOTAL_LABEL = "(all)"
_MIN_PHONE_DIGITS = 7


def estimate_distinct_buyers(orders_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count orders and estimate distinct buyers by month and province, with subtotals.

    A single pass builds one HyperLogLog sketch per (month, province), and subtotals merge those sketches.
    The default sketch size has a standard error of 0.8%.
    """
    province = coalesce(shipping_address()["state"], lit("unknown"))
    sketches_df = (
        _orders_with_customer(orders_df)
        .groupBy(utc_month("created_at").alias("month"), province.alias("province"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", sketch_bits).alias("sketch"),
        )
    )
    cube_df = sketches_df.cube("month", "province").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return cube_df.fillna(_SUBTOTAL_LABEL, ["month", "province"])


def resolve_customer_identities(orders_df: DataFrame) -> DataFrame:
    """Group accounts that share a phone number or email address, directly or transitively."""
    normalized_phone = regexp_replace(shipping_address()["phone"], "[^0-9]", "")
    normalized_email = lower(trim(customer_email()))
    purchases_df = materialize(
        _orders_with_customer(orders_df).select(
            "customer_id",
            normalized_phone.alias("phone"),
            normalized_email.alias("email"),
        )
    )

    components_df = connected_components(
        _link_shared_contacts(purchases_df), "customer_id", "first_user"
    )
    members_df = materialize(
        purchases_df.groupBy("customer_id")
        .agg(count("*").alias("orders"))
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id", coalesce("root", "customer_id").alias("group_id"), "orders"
        )
    )
    groups_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("orders").alias("group_orders")
    )
    return lookup_join(members_df, groups_df, "group_id").select(
        "customer_id", "group_id", "group_size", "orders", "group_orders"
    )


def _orders_with_customer(orders_df: DataFrame) -> DataFrame:
    return (
        parse_orders(orders_df, "customer")
        .withColumn("customer_id", customer_id())
        .filter(is_non_empty("customer_id"))
    )


def _link_shared_contacts(purchases_df: DataFrame) -> DataFrame:
    """Link each customer sharing a contact to its lowest customer ID, giving n edges instead of n^2 for all pairs."""
    phone, email = col("phone"), col("email")
    valid_contacts = array(
        when((length(phone) >= _MIN_PHONE_DIGITS) & phone.rlike("[1-9]"), phone),
        when(email.contains("@"), email),
    )
    customer_contacts_df = (
        purchases_df.select("customer_id", explode(valid_contacts).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts_df = (
        customer_contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    return lookup_join(
        customer_contacts_df, shared_contacts_df.drop("users"), "contact"
    )
