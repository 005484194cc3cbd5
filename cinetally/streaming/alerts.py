"""Alerts for titles that gain or lose acclaimed status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.periods import HOUR, MINUTE, period_no
from cinetally.functions.predicates import AcclaimThresholds, has_usable_rating
from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.operators.ranking import first_per_group
from cinetally.operators.unions import stack
from cinetally.plans.questions import ACCLAIM
from cinetally.storage.workspace import stage_with_metrics
from cinetally.streaming.feed import foreach_on_time_batch
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import filter_by_keys
from cinetally.streaming.tables import BatchTable, KeyedTable

STATE_SCHEMA = "update_id bigint, tconst string, updated_at timestamp, hour bigint, acclaimed boolean"
TRANSITION_SCHEMA = f"{STATE_SCHEMA}, direction string"
TRANSITION_KEYS = ["tconst", "update_id"]


class AcclaimAlerts:
    """Emits an ``entered`` or ``left`` alert for each update that changes a title's acclaim state.

    Only on-time updates with an in-range rating are used. An out-of-order update can add or retract
    a past alert, so each batch recomputes every affected title from its earliest hour in the batch.
    The initial state comes from the title's last transition before that hour, which is either an
    alert or its first update.
    """

    def __init__(self, job: StreamJob, thresholds: AcclaimThresholds = ACCLAIM):
        self._job = job
        self._acclaim = thresholds
        self._journal = BatchTable(
            job.folder("journal"), STATE_SCHEMA, ["hour", "tconst"]
        )
        self._turns = KeyedTable(
            job.folder("turns"), TRANSITION_SCHEMA, TRANSITION_KEYS
        )
        self._alerts = KeyedTable(
            job.folder("alerts"), TRANSITION_SCHEMA, TRANSITION_KEYS
        )

    def start(self, updates: DataFrame) -> None:
        columns = ["tconst", "updated_at", "average_rating", "num_votes"]
        foreach_on_time_batch(self._job, updates, columns, self._revise)

    def read(self) -> DataFrame:
        return self._alerts.read().select(
            "update_id", "tconst", "updated_at", "direction"
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        states = batch_df.filter(has_usable_rating()).select(
            "update_id",
            "tconst",
            "updated_at",
            period_no("updated_at", HOUR).alias("hour"),
            self._acclaim.condition().alias("acclaimed"),
        )
        new_states = self._journal.write(states, batch_id)
        changes = self._turns.upsert(
            self._changed_turns(new_states, batch_id), batch_id
        )
        self._alerts.upsert(changes.filter("direction IS NOT NULL"), batch_id)

    def _changed_turns(self, new_states: DataFrame, batch_id: int) -> DataFrame:
        cutoffs, metrics = stage_with_metrics(
            new_states.groupBy("tconst").agg(F.min("hour").alias("cutoff")),
            titles=F.count("*"),
            earliest=F.min("cutoff"),
        )
        title_ids = cutoffs.select("tconst")
        is_recent = F.col("hour") >= F.col("cutoff")

        def with_cutoff(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, broadcast_if_small(cutoffs, metrics["titles"]), "tconst"
            )

        journal = self._journal.read(batch_id).filter(
            F.col("hour") >= F.lit(metrics["earliest"])
        )
        states = with_cutoff(
            filter_by_keys(journal, title_ids).union(new_states)
        ).filter(is_recent)
        transitions = with_cutoff(self._turns.read(among=title_ids))
        newest_first = [F.desc("updated_at"), F.desc("update_id")]
        initial_states = first_per_group(
            transitions.filter(~is_recent), ["tconst"], newest_first
        )
        recomputed_df = _turns(
            stack([initial_states.drop("direction"), states])
        ).filter(is_recent)
        return _diff_transitions(
            transitions.filter(is_recent), recomputed_df.drop("cutoff")
        )


def _turns(states: DataFrame) -> DataFrame:
    """Return each title's state transitions, including its first update with a null ``direction``.

    The feed can be heavily skewed towards one title, so updates are first compared within each
    minute. Only the first and last update of each minute go into the per-title window partition.
    """
    minute = period_no("updated_at", MINUTE)
    minute_window = Window.partitionBy("tconst", "minute").orderBy(
        "updated_at", "update_id"
    )
    title_window = Window.partitionBy("tconst", "inner_minute").orderBy(
        "updated_at", "update_id"
    )
    prev_state = F.lag("acclaimed").over(minute_window)
    next_state = F.lead("acclaimed").over(minute_window)
    inner_minute = F.when(
        prev_state.isNotNull() & next_state.isNotNull(), F.col("minute")
    )
    direction = F.when(F.col("previous"), "left").when(~F.col("previous"), "entered")
    return (
        states.withColumn("minute", minute)
        .withColumns({"previous": prev_state, "inner_minute": inner_minute})
        .filter("inner_minute IS NULL OR previous <> acclaimed")
        .withColumn(
            "previous", F.coalesce("previous", F.lag("acclaimed").over(title_window))
        )
        .filter("previous IS DISTINCT FROM acclaimed")
        .select(*states.columns, direction.alias("direction"))
    )


def _diff_transitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return transitions that are new or became alerts, plus removed ones flagged ``deleted``."""
    join_keys = [name for name in after_df.columns if name != "direction"]
    old_df = before_df.selectExpr(
        *join_keys, "direction AS old_direction", "true AS was_turn"
    )
    return (
        old_df.join(after_df.withColumn("is_turn", F.lit(True)), join_keys, "full")
        .filter(
            "was_turn IS DISTINCT FROM is_turn OR old_direction IS DISTINCT FROM direction"
        )
        .selectExpr(
            *join_keys,
            "coalesce(direction, old_direction) AS direction",
            "is_turn IS NULL AS deleted",
        )
    )
