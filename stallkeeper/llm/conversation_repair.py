"""Minimum-cost conversation repair.

A valid conversation is either empty or an optional system turn followed by alternating user and assistant turns.

The edit operations are Keep, Rerole, Delete and Insert, and the audit string records their initials. The optimal
edit sequence is a minimum-cost path through a four-state machine, computed by `hirschberg`. Long conversations
are split into parts. Each part is collapsed into a single step, the same search over those steps determines
the states at the part boundaries, and all parts are then repaired in parallel.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    greatest,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    make_rowwise_udf,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.hirschberg import Step, as_one_step, find_min_cost_path
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RowNumber, PreviousNonNull, scan
from stallkeeper.session import materialize

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_STATES = _EMPTY, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = dict.fromkeys(_STATES, ("user", _AFTER_USER)) | {
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT)
}

# The search only needs each turn's kind: a two-character code of its role initial and its status.
_INITIALS, _OTHER_ROLE = ("s", "u", "a"), "?"
_TURN_STATUSES = _SOUND, _TRUNCATED, _UNUSABLE = ".", "~", "!"

_REPAIR_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "sources": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)
_TRANSITION_MATRIX_TYPE = pa.list_(pa.list_(pa.int64()))
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
_REPAIR_CACHE_SIZE = 4096


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keep is free, and retaining a truncated turn adds the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(f"Edits must cost something: {self}")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, turns_per_part: int = 512
) -> DataFrame:
    """Repair the conversations in `turns` (`conv_id`, `turn`, `role`, `text`). Other columns are ignored.

    Returns one row per `conv_id` and zero-based `part`; only very long conversations have multiple parts.
    Concatenated in part order, `messages` (`role`, `text`) gives the repaired conversation and `audit` gives
    its edit sequence. The `METRIC_COLUMNS` sum to the conversation's totals, regardless of `turns_per_part`.

    - `gaps`: count of missing turn numbers between the minimum and the maximum.
    - `blank` (only ASCII whitespace), `duplicate` (role and text seen earlier) and `truncated` (not ending
      in `.`, `!` or `?`): turns counted by their first failed check. Blank and duplicate turns are always deleted.
    - `illegal`: adjacent turns whose role initials are not su, ua or au. Roles are identified by their initials.
    - `cost`: total edit cost. Ties are broken by the smallest audit string in ASCII order. Inserted turns
      have empty text.

    Turns are ordered by turn number, nulls first, then by role, text prefix and text hash, so a repeated
    row counts as a duplicate. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Empty input returns no rows.
    """
    if turns_per_part < 2:
        raise ValueError(f"turns_per_part must be at least 2: {turns_per_part}")
    search = _EditSearch(costs)
    turn_columns = (
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    normalized_turns = turns.select(struct("conv_id").alias("conv"), *turn_columns)
    turn_counts = normalized_turns.groupBy("conv").agg(F.count("*").alias("size"))
    long_convs = materialize(turn_counts.filter(col("size") > turns_per_part))

    short_conv_turns = _with_turn_context_single_task(
        lookup_join(normalized_turns, long_convs, "conv", "left_anti")
    )
    parts = _with_default_boundary_states(_parts(short_conv_turns, turns_per_part))
    if max_turns := long_convs.agg(F.max("size")).first()[0]:
        long_conv_turns = _with_turn_context_sliced(
            lookup_join(normalized_turns, long_convs, "conv", "left_semi")
        )
        long_parts = materialize(_parts(long_conv_turns, turns_per_part))
        steps = long_parts.select(
            "conv",
            "part",
            make_rowwise_udf(search.summary, _TRANSITION_MATRIX_TYPE)("kinds").alias(
                "step"
            ),
        )
        boundary_states = _compute_boundary_states(
            steps, -(-max_turns // turns_per_part), turns_per_part, search
        )
        parts = parts.unionByName(long_parts.join(boundary_states, ["conv", "part"]))

    def build_message(source_index: Column, role: Column) -> Column:
        source_turn = get("turns", source_index)
        return record(
            role=coalesce(role, source_turn["role"]),
            text=coalesce(source_turn["text"], lit("")),
        )

    repaired = with_struct_fields(
        parts, make_rowwise_udf(search.repair, _REPAIR_TYPE)("kinds", "entry", "exit")
    )
    messages = zip_with("sources", "roles", build_message).alias("messages")
    return repaired.select("conv.conv_id", "part", *METRIC_COLUMNS, "audit", messages)


class _EditSearch:
    """Finds the minimum-cost edits for a part from its turn kinds alone, so the text never leaves the JVM."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        kinds = [
            initial + status
            for initial in (*_INITIALS, _OTHER_ROLE)
            for status in _TURN_STATUSES
        ]
        self._step_of = {kind: self._step(*kind) for kind in kinds}
        missing_turns = {
            _EMPTY: 0,
            _AFTER_SYSTEM: 2,
            _AFTER_USER: 1,
            _AFTER_ASSISTANT: 0,
        }
        self._closing_costs = {
            state: count * costs.insert for state, count in missing_turns.items()
        }
        self._remembered = {}

    def summary(self, kinds: str) -> Step:
        return as_one_step(self._steps(kinds), _STATES)

    def crossings(
        self, steps: list[Step], entry_state: int, exit_state: int | None
    ) -> list[tuple[int, int]]:
        """Return each step's (entry, exit) states. The exit of a conversation's last step is None (unconstrained)."""
        states = self._path(steps, entry_state, exit_state)[:-1]
        return list(zip([entry_state, *states], [*states, exit_state], strict=True))

    def repair(self, kinds: str, entry_state: int, exit_state: int | None) -> dict:
        """Repair one part. Most conversations follow a few patterns, so each task caches its first results."""
        result = self._remembered.get((kinds, entry_state, exit_state)) or self._solve(
            self._steps(kinds), entry_state, exit_state
        )
        if len(self._remembered) < _REPAIR_CACHE_SIZE:
            self._remembered[kinds, entry_state, exit_state] = result
        return result

    def _solve(
        self, steps: list[Step], entry_state: int, exit_state: int | None
    ) -> dict:
        """Return the cost, the audit string, and the source index and new role of each output turn."""
        states = [entry_state, *self._path(steps, entry_state, exit_state)]
        transitions = [
            transition
            for i, step in enumerate(steps)
            for transition in step
            if list(transition[:2]) == states[i : i + 2]
        ]
        closing_cost = self._closing_costs[states[-1]] if exit_state is None else 0
        edits = [label for *_, label in transitions] + [
            "I" * (closing_cost // self._costs.insert)
        ]
        sources, roles = [], []
        for source_index, (state, label) in enumerate(zip(states, edits, strict=True)):
            for edit in label.replace("D", ""):
                role, state = _EXPECTED_TRANSITIONS[state]
                sources.append(None if edit == "I" else source_index)
                roles.append(None if edit == "K" else role)
        total_cost = sum(cost for _, _, cost, _ in transitions) + closing_cost
        return {
            "cost": total_cost,
            "audit": "".join(edits),
            "sources": sources,
            "roles": roles,
        }

    def _path(
        self, steps: list[Step], entry_state: int, exit_state: int | None
    ) -> list[int]:
        return find_min_cost_path(
            steps,
            entry_state,
            self._closing_costs if exit_state is None else {exit_state: 0},
        )

    def _steps(self, kinds: str) -> list[Step]:
        return [self._step_of[kind] for kind in kinds.split()]

    def _step(self, initial: str, status: str) -> Step:
        """Return the minimum-cost transition per state pair for one turn, including any insertion before it.

        Two insertions before a turn never help. An insertion before a deletion can follow it instead, for the same
        cost and a smaller audit string. Labels are prefix-free, so audit strings sort like their label sequences.
        """
        costs = self._costs
        candidates = [(state, state, self._costs.delete, "D") for state in _STATES]
        if status != _UNUSABLE:
            base_cost = costs.truncated if status == _TRUNCATED else 0
            if initial == "s":
                candidates.append((_EMPTY, _AFTER_SYSTEM, base_cost, "K"))
            for source in _STATES:
                for state, cost, label in (
                    (source, base_cost, ""),
                    (_EXPECTED_TRANSITIONS[source][1], base_cost + costs.insert, "I"),
                ):
                    role, target = _EXPECTED_TRANSITIONS[state]
                    edit_cost, edit = (
                        (0, "K") if role[0] == initial else (costs.rerole, "R")
                    )
                    candidates.append((source, target, cost + edit_cost, label + edit))
        return list(
            {
                candidate[:2]: candidate
                for candidate in sorted(candidates, reverse=True)
            }.values()
        )


def _turn_sort_keys() -> list[Column]:
    return [col("turn"), col("role"), left("text", lit(64)), xxhash64("text")]


def _with_turn_context_single_task(turns: DataFrame) -> DataFrame:
    """Add each turn's `position`, the previous role and turn number, and the `first` position of its role and text."""
    conv_window = Window.partitionBy("conv").orderBy(*_turn_sort_keys())
    window_exprs = {
        "position": row_number(),
        "role_before": lag("role"),
        "turn_before": lag("turn"),
    }
    with_context = turns.withColumns(
        {name: expr.over(conv_window) for name, expr in window_exprs.items()}
    )
    return with_context.withColumn(
        "first", F.min("position").over(Window.partitionBy("conv", "role", "text"))
    )


def _with_turn_context_sliced(turns: DataFrame) -> DataFrame:
    """Add the same context as `_with_turn_context_single_task`, for conversations of any size."""
    with_row_ids = materialize(turns.withColumn("row", monotonically_increasing_id()))
    measures = {
        "position": RowNumber(),
        "role_before": PreviousNonNull("role"),
        "turn_before": PreviousNonNull("turn"),
    }
    scanned = scan(with_row_ids, ["conv"], [*_turn_sort_keys(), "row"], **measures)
    hashed = materialize(scanned.withColumn("digest", sha2("text", 256)))
    dedup_keys = ["conv", "role", "digest"]
    return lookup_join(
        hashed,
        materialize(hashed.groupBy(dedup_keys).agg(F.min("position").alias("first"))),
        dedup_keys,
    )


def _parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into parts, each with its ordered `turns`, their `kinds` and its data quality counts."""
    last_character = right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(col("position") > col("first"), "duplicate")
        .when(~last_character.isin(".", "!", "?"), "truncated")
    )
    initial = left("role", lit(1))
    previous_initial = left("role_before", lit(1))
    status = when(col("fault").isNull(), _SOUND).when(
        col("fault") == "truncated", _TRUNCATED
    )
    kind = concat(
        when(initial.isin(*_INITIALS), initial).otherwise(_OTHER_ROLE),
        status.otherwise(_UNUSABLE),
    )
    turn = struct(
        col("position").cast("long").alias("position"),
        kind.alias("kind"),
        "role",
        "text",
    )

    classified = turns.withColumns(
        {"fault": fault, "part": floor((col("position") - 1) / turns_per_part)}
    )
    parts = classified.groupBy("conv", "part").agg(
        coalesce_zero(
            F.sum(greatest(col("turn") - col("turn_before") - 1, lit(0)))
        ).alias("gaps"),
        *(
            count_if(col("fault") == name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ),
        count_if(~concat(previous_initial, initial).isin("su", "ua", "au")).alias(
            "illegal"
        ),
        sort_array(collect_list(turn)).alias("turns"),
    )
    return parts.withColumn("kinds", array_join("turns.kind", " "))


def _with_default_boundary_states(single_part_convs: DataFrame) -> DataFrame:
    return single_part_convs.withColumns(
        {"entry": lit(_EMPTY), "exit": lit(None).cast("int")}
    )


def _compute_boundary_states(
    steps: DataFrame, max_parts: int, fan_in: int, search: _EditSearch
) -> DataFrame:
    """Compute each part's `entry` and `exit` state from its `step`. A task handles at most `fan_in` steps at once."""
    ordered_steps = sort_array(collect_list(struct("part", "step")))["step"]
    grouped = steps.groupBy("conv", floor(col("part") / fan_in).alias("group"))
    groups = materialize(
        grouped.agg(ordered_steps.alias("steps")).withColumnRenamed("group", "part")
    )
    if max_parts <= fan_in:
        groups = _with_default_boundary_states(groups)
    else:
        step = make_rowwise_udf(
            partial(as_one_step, states=_STATES), _TRANSITION_MATRIX_TYPE
        )("steps").alias("step")
        group_states = _compute_boundary_states(
            groups.select("conv", "part", step), -(-max_parts // fan_in), fan_in, search
        )
        groups = groups.join(group_states, ["conv", "part"])
    part_states = posexplode(
        make_rowwise_udf(search.crossings, _BOUNDARY_STATES_TYPE)(
            "steps", "entry", "exit"
        )
    ).alias("index", "states")
    part = (col("part") * fan_in + col("index")).alias("part")
    return groups.select("conv", "part", part_states).select("conv", part, "states.*")
