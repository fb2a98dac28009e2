"""What free text in the logs holds: payload fields and recurring failure reasons."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import epoch_ms

JSON_TYPES = ["array", "boolean", "null", "number", "object", "string"]


class _Object(list):
    """A JSON object as its (name, value) pairs, repeated names included."""


_TYPE_OF = {list: "array", bool: "boolean", type(None): "null", float: "number", _Object: "object", str: "string"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_PARSER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=float, parse_constant=_refuse)


def top_fields(text: str | None) -> list[tuple[str, str]] | None:
    """(name, type) of each field of a JSON object, or None if text is anything else."""
    try:
        value = _PARSER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return [(name, _TYPE_OF[type(v)]) for name, v in value] if isinstance(value, _Object) else None


def payload_field_catalog(steps: DataFrame) -> DataFrame:
    """Fields at the top level of each service's payloads, how often and with which types.

    Only payloads that are one JSON object in strict notation count: payloads is the
    service's number of them and records those with the field. A null service is a group
    of its own. Each task counts its records first, so only one row per service, field and
    batch is shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads, records, types = Counter(), Counter(), Counter()
            for service, text in zip(batch["service_info"], batch["msg_body"]):
                fields = top_fields(text)
                if fields is not None:
                    payloads[service] += 1
                    records.update({(service, name) for name, _ in fields})
                    types.update({(service, name, kind) for name, kind in fields})
            rows = [(s, None, None, n) for s, n in payloads.items()] + [(s, f, None, n) for (s, f), n in records.items()]
            rows += [(s, f, t, n) for (s, f, t), n in types.items()]
            clean = lambda name: name and name.encode("utf-8", "replace").decode()
            yield pd.DataFrame([(s, clean(f), t, n) for s, f, t, n in rows], columns=["service_info", "field", "type", "n"])

    counts = (steps.where("msg_body IS NOT NULL").select("service_info", "msg_body")
              .mapInPandas(count, "service_info string, field string, type string, n long")
              .groupBy("service_info", "field")
              .agg(F.sum(F.when(F.col("type").isNull(), F.col("n"))).alias("records"),
                   F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types")))
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("service_info"))
    return (counts.withColumn("payloads", total).where("field IS NOT NULL")
            .select("service_info", "field", "payloads", "records", "types"))


def reason_patterns(raw: DataFrame) -> DataFrame:
    """Failure reasons of raw log records, grouped where they differ only in their numbers."""
    time = epoch_ms("log_time_in")
    return (raw.where("log_msg_reason != ''")
            .select(F.regexp_replace("log_msg_reason", "[0-9]+", "#").alias("pattern"), "tran_seq", "service_id", time.alias("ms"))
            .groupBy("pattern")
            .agg(F.count("*").alias("records"), F.count_distinct("tran_seq").alias("calls"),
                 F.count_distinct("service_id").alias("services"), F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms")))
