"""Call summaries from step records.

A proxy logs one record per processing step; records share a call id
(``tran_seq``). A call is summarised when it has a start step ('01') and at
least one terminal step ('21', '22', '23'). It yields one row per terminal
group, that is per terminal step id and caller-attribute tuple, with

* call_time: the least entry time of its start steps, floored to seconds;
* latency_ms: the group's greatest exit time minus that start;
* status_code: the text-wise greatest status code over all kept steps of the
  call (so '99' beats '500');

and rows equal in every column appear once.

``call_summary`` reads the records once and is built for skew: one call id
(ids that clients never set) may hold a large share of all records.

1. Records are aggregated per (call, attributes, status code) with map-side
   partial aggregation, so re-sent copies and the records of a hot call id
   collapse before the shuffle.
2. A window per call over those few rows gives each its call's start and status.
3. Within one (call, attributes) group there are at most three terminal ends,
   so the distinct-row rule is applied on a bounded array.

Streams keep the same aggregates as partials that merge (``call_partials``,
``terminal_partials``).

The parts ``call_start``, ``call_end``, ``pair_start_end``, ``attach_steps``
and ``call_status`` expose the same semantics step by step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.times import epoch_ms, format_call_time
from callscope.operators.steps import kept_steps
from callscope.schemas import ATTRIBUTES, START_STEP, SUMMARY_COLUMNS, TERMINAL_STEPS

PAIR_COLUMNS = ["tran_seq", *ATTRIBUTES, "call_time", "latency_ms"]


def _time(df: DataFrame, name: str):
    """A time column as epoch ms: parsed strictly from text, or taken as is if typed."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return epoch_ms(name)
    return F.col(name).cast("bigint")


def terminal_partials(steps: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by, call, attributes) of terminal records: has_<id> and end_<id> per terminal step id.

    These partial aggregates merge by taking maxima (``merge_terminal``), so
    batches of records can be folded in one after another.
    """
    step = F.col("log_step_id")
    tout = _time(steps, "log_time_out")
    keyed = (kept_steps(steps).where(step.isin(*TERMINAL_STEPS))
             .select(*by, "tran_seq", *ATTRIBUTES,
                     *[(step == s).cast("int").alias(f"has_{s}") for s in TERMINAL_STEPS],
                     *[F.when(step == s, tout).alias(f"end_{s}") for s in TERMINAL_STEPS]))
    return merge_terminal(keyed, by)


def merge_terminal(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    aggs = ([F.max(f"has_{s}").alias(f"has_{s}") for s in TERMINAL_STEPS]
            + [F.max(f"end_{s}").alias(f"end_{s}") for s in TERMINAL_STEPS])
    return partials.groupBy(*by, "tran_seq", *ATTRIBUTES).agg(*aggs)


def call_partials(steps: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by, call): least start time, has-start flag and greatest status code.

    Records first collapse per (call, status code) with fixed-width
    aggregates (hash aggregation, map-side combine, a hot call id spread over
    its codes); only those few rows per call take part in the text maximum.
    The result merges with ``merge_calls``.
    """
    step = F.col("log_step_id")
    is_start = step == START_STEP
    per_code = (kept_steps(steps)
                .select(*by, "tran_seq", "log_msg_code", is_start.cast("int").alias("has_start"),
                        F.when(is_start, _time(steps, "log_time_in")).alias("start_ms"))
                .groupBy(*by, "tran_seq", "log_msg_code")
                .agg(F.min("start_ms").alias("start_ms"), F.max("has_start").alias("has_start"))
                .withColumnRenamed("log_msg_code", "status_code"))
    return merge_calls(per_code, by)


def merge_calls(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    aggs = [F.min("start_ms").alias("start_ms"), F.max("has_start").alias("has_start"),
            F.max("status_code").alias("status_code")]
    return partials.groupBy(*by, "tran_seq").agg(*aggs)


def summary_from_partials(terminal: DataFrame, calls: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Summary rows from merged terminal and call partials.

    Within one (call, attributes) group there are at most three terminal
    ends, so the distinct-row rule is applied on a bounded array before the
    join, and nothing is aggregated after it.
    """
    by = tuple(by)
    starts = calls.where(F.col("has_start") == 1).select(*by, "tran_seq", "start_ms", "status_code")
    return _summary_rows(terminal.join(starts, [*by, "tran_seq"], "inner"), by)


def _summary_rows(groups: DataFrame, by: tuple[str, ...], also: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct exit time of each (call, attributes), given with its call's start and status."""
    ends = F.array_distinct(F.filter(
        F.array(*[F.when(F.col(f"has_{s}") == 1, F.struct(F.col(f"end_{s}").alias("e")))
                  for s in TERMINAL_STEPS]),
        lambda x: x.isNotNull()))
    # Without a start time every latency is null, so the group gives one row.
    no_end = F.array(F.struct(F.lit(None).cast("bigint").alias("e")))
    chosen = F.when(F.col("start_ms").isNull(), no_end).otherwise(ends)
    return (groups.select(*by, "tran_seq", *ATTRIBUTES, "start_ms", "status_code", F.explode(chosen).alias("end"))
            .select(*by, "tran_seq", *ATTRIBUTES,
                    format_call_time("start_ms").alias("call_time"),
                    F.try_subtract(F.col("end.e"), F.col("start_ms")).alias("latency_ms"),
                    "status_code", *also))


def call_summary(steps: DataFrame, by: tuple[str, ...] = (), also: tuple[str, ...] = ()) -> DataFrame:
    """Summarise calls from step records (see the module docstring).

    ``by`` names extra key columns (such as a day or a run number) that split
    the input into independent batches summarised side by side in one plan;
    they lead the output columns. ``also=("start_ms",)`` adds the start in epoch ms.
    """
    by = tuple(by)
    step, is_start = F.col("log_step_id"), F.col("log_step_id") == START_STEP
    tin, tout = _time(steps, "log_time_in"), _time(steps, "log_time_out")
    has, end = [f"has_{s}" for s in TERMINAL_STEPS], [f"end_{s}" for s in TERMINAL_STEPS]
    # The input is read once and combined before the shuffle, so a call id that many
    # unrelated calls share brings only a row per attributes and code to its window.
    # Only terminal records give a summary its attributes; the others go without.
    attributes = [F.when(step.isin(*TERMINAL_STEPS), F.col(c)).alias(c) for c in ATTRIBUTES]
    reduced = (kept_steps(steps).where(F.col("tran_seq").isNotNull())
               .select(*by, "tran_seq", *attributes, "log_msg_code", is_start.cast("int").alias("has_start"),
                       F.when(is_start, tin).alias("start_ms"),
                       *[(step == s).cast("int").alias(h) for s, h in zip(TERMINAL_STEPS, has)],
                       *[F.when(step == s, tout).alias(e) for s, e in zip(TERMINAL_STEPS, end)])
               .groupBy(*by, "tran_seq", *ATTRIBUTES, "log_msg_code")
               .agg(F.min("start_ms").alias("start_ms"), *[F.max(c).alias(c) for c in ("has_start", *has, *end)]))
    call = Window.partitionBy(*by, "tran_seq")
    known = reduced.select(*by, "tran_seq", *ATTRIBUTES, *has, *end, F.min("start_ms").over(call).alias("start_ms"),
                           F.max("has_start").over(call).alias("has_start"), F.max("log_msg_code").over(call).alias("status_code"))
    groups = (known.where((F.col("has_start") == 1) & (F.greatest(*has) == 1))
              .groupBy(*by, "tran_seq", *ATTRIBUTES, "start_ms", "status_code").agg(*[F.max(c).alias(c) for c in (*has, *end)]))
    return _summary_rows(groups, by, also)


def call_start(steps: DataFrame) -> DataFrame:
    """One row per call with a kept '01' step: least valid entry time."""
    return (kept_steps(steps).where(F.col("log_step_id") == START_STEP)
            .groupBy("tran_seq").agg(F.min(epoch_ms("log_time_in")).alias("start_ms")))


def call_end(steps: DataFrame) -> DataFrame:
    """Greatest valid exit time per call, terminal step id and attributes.

    The step id is not output, so two groups may give equal rows; both stay.
    """
    return (kept_steps(steps).where(F.col("log_step_id").isin(*TERMINAL_STEPS))
            .groupBy("tran_seq", "log_step_id", *ATTRIBUTES)
            .agg(F.max(epoch_ms("log_time_out")).alias("end_ms"))
            .select("tran_seq", *ATTRIBUTES, "end_ms"))


def pair_start_end(steps: DataFrame) -> DataFrame:
    """Each call's start paired with each of its terminal groups."""
    pairs = call_start(steps).join(call_end(steps), "tran_seq", "inner")
    return pairs.select("tran_seq", *ATTRIBUTES,
                        format_call_time("start_ms").alias("call_time"),
                        F.try_subtract(F.col("end_ms"), F.col("start_ms")).alias("latency_ms"))


COPIES = 10_000


def _code_counts(steps: DataFrame) -> DataFrame:
    """Kept steps per (call, status code) with their number of records."""
    return (kept_steps(steps).groupBy("tran_seq", "log_msg_code")
            .agg(F.count(F.lit(1)).alias("records")))


def attach_steps(steps: DataFrame) -> DataFrame:
    """Every kept step of a call attached to each of the call's pairs.

    The output has (kept steps x pairs) rows per call by definition. The join
    runs on per-(call, code) record counts rather than on raw records, and the
    rows are expanded only after it.
    """
    joined = pair_start_end(steps).join(_code_counts(steps), "tran_seq", "inner")
    # Copies are made in two steps, so that no array is as long as a call's records.
    blocks = joined.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("records") - 1) / COPIES))).alias("_block"))
    left = F.least(F.col("records") - F.col("_block") * COPIES, F.lit(COPIES))
    return (blocks.select(*PAIR_COLUMNS, "log_msg_code", F.explode(F.sequence(F.lit(1), left)).alias("_copy"))
            .drop("_copy"))


def call_status(steps: DataFrame, min_rows: int = 2) -> DataFrame:
    """Greatest status per pair over its attached steps, for groups of at least min_rows.

    Grouping the attached rows by the seven pair columns gives, per group,
    n = (copies of the pair) x (kept records of the call) and the greatest
    code over the call's kept records; both are computed without expanding
    the attached rows.
    """
    pair_copies = pair_start_end(steps).groupBy(*PAIR_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    per_call = kept_steps(steps).groupBy("tran_seq").agg(
        F.max("log_msg_code").alias("status_code"), F.count(F.lit(1)).alias("records"))
    out = pair_copies.join(per_call, "tran_seq", "inner").select(
        *PAIR_COLUMNS, "status_code", (F.col("copies") * F.col("records")).alias("n"))
    return out.where(F.col("n") >= F.lit(int(min_rows)))


def summary_columns(df: DataFrame) -> DataFrame:
    """Project a DataFrame to the call-summary columns, in order."""
    return df.select(*SUMMARY_COLUMNS)
