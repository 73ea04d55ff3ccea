"""Match a step's requests to their logged responses so that only open requests are offered for sending."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    when,
)

from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.orders import status

ANSWERED = "answered"
OPEN = "open"
BLOCKED = "blocked"

_REQUEST_KEY = ["order_id", "endpoint", "attempt"]
_REQUEST_COLUMNS = ["service", "method", "path", "body", "not_before"]


def build_outbox_entries(
    outcomes: DataFrame, requests: DataFrame, endpoints: tuple[str, ...]
) -> DataFrame:
    """Return one row per request, with its `state`, for the orders in a step's `outcomes`.

    A step uses its first endpoint for the first call and its last endpoint for all later calls. Each ID in
    `call_ids` represents an answered request. A pending order needs one more request, which is open (with its
    request columns populated) if it exists in `requests`, or blocked if it could not be built.
    """
    call_ids = coalesce("call_ids", array())
    is_pending = col("outcome") == status.PENDING
    padded_call_ids = when(
        is_pending, array_append(call_ids, lit(None).cast("bigint"))
    ).otherwise(call_ids)
    exploded = outcomes.select(
        "order_id", posexplode(padded_call_ids).alias("step", "call_id")
    ).distinct()
    attempts = exploded.select(
        "order_id",
        when(col("step") == 0, endpoints[0]).otherwise(endpoints[-1]).alias("endpoint"),
        greatest(col("step") + 2 - len(endpoints), lit(1)).alias("attempt"),
        "call_id",
    )
    answered = attempts.filter(col("call_id").isNotNull()).withColumn(
        "state", lit(ANSWERED)
    )
    deduplicated_requests = first_per_key(
        requests.select(*_REQUEST_KEY, *_REQUEST_COLUMNS), _REQUEST_KEY, "body"
    )
    pending = attempts.filter(col("call_id").isNull()).join(
        deduplicated_requests, _REQUEST_KEY, "left"
    )
    pending = pending.withColumn(
        "state", when(col("method").isNull(), BLOCKED).otherwise(OPEN)
    )
    return pending.unionByName(answered, allowMissingColumns=True)
