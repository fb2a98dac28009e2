"""Configured SQL over the step records.

A deployment keeps its summary query as text with '###' standing for the
input table. The job registers the step records under a fresh view name,
substitutes it for every '###', and runs the text as Spark SQL. The loader
needs a text key column in the result (``UUID`` by default), so its absence
fails the job before any output is produced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.sources.tables import step_logs

PLACEHOLDER = "###"

# The summary template used when none is configured: start steps per call.
DEFAULT_TEMPLATE = ("select tran_seq as UUID, count(*) as steps from ### "
                    "where log_step_id = '01' group by tran_seq")


class TemplateKeyError(ValueError):
    """The template's result lacks the key column or it is not text."""


def run_template(df: DataFrame, template: str, key: str = "UUID") -> DataFrame:
    """Run a '###' template over df and check the key column."""
    if PLACEHOLDER not in template:
        raise ValueError("the template has no '###' placeholder")
    view = f"callscope_input_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    out = df.sparkSession.sql(template.replace(PLACEHOLDER, view))
    fields = {f.name: f.dataType for f in out.schema.fields}
    if key not in fields or not isinstance(fields[key], T.StringType):
        raise TemplateKeyError(f"the result needs a text column {key!r}; it has {list(fields)}")
    return out


def sql_template(spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE,
                 key: str = "UUID") -> DataFrame:
    """Run a configured '###' SQL template over the step records."""
    return run_template(step_logs(spark, root), template, key)


SQL_TEMPLATE_SQL = DEFAULT_TEMPLATE.replace(PLACEHOLDER, "step_logs")
