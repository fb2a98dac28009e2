"""Tables handed to others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from callscope.operators.pseudonyms import pseudonymise
from callscope.session import new_run_dir
from callscope.sources.tables import step_logs

PERSONAL = ["tran_seq", "request_ip", "access_key", "service_caller"]


def pseudonymised_step_export(spark: SparkSession, root: str, secret: str | None = None, out_path: str | None = None) -> DataFrame:
    """Write the step records with call ids, addresses, keys and callers replaced, and return the export.

    Payloads are left out, as they repeat such values. Exports made with the same secret
    join. Without one, a random secret is used and forgotten, and the export joins no other.
    """
    out = out_path or new_run_dir(spark, "pseudonymised")
    steps = pseudonymise(step_logs(spark, root).drop("msg_body"), PERSONAL, secret or secrets.token_hex(32))
    steps.write.parquet(out)
    return spark.read.schema(steps.schema).parquet(out)
