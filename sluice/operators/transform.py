"""Optional user function applied to each payload before parsing.

A transform is either a ``Column -> Column`` function (it stays in the JVM and
is the fast path), or a Python ``str -> str`` function wrapped with
``python_transform``, which runs in Arrow batches through a pandas UDF and
turns each exception into an error text with its traceback.  Rows whose
transform fails keep their original message and go to the dead letter like
parse failures; the others continue with the transformed payload.
"""

from __future__ import annotations

import sys
import traceback
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sluice.operators.envelope import fail_where

TRANSFORM_RESULT = "struct<payload:string,error:string,trace:string>"
TRANSFORM_ERROR_PREFIX = "Transform failed: "


def python_transform(func: Callable[[str], str]) -> Callable[[Column], Column]:
    """Wrap a Python ``str -> str`` function as a vectorized, exception-safe transform.

    A null payload is passed through without calling ``func``.  This module and
    the function's own module travel with the task by value, so executors need
    not have the package installed.
    """
    for module in {__name__, func.__module__}:
        if module in sys.modules and module not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(sys.modules[module])

    @pandas_udf(TRANSFORM_RESULT)
    def run(payloads: pd.Series) -> pd.DataFrame:
        out_payload, out_error, out_trace = [], [], []
        for value in payloads:
            if value is None:
                out_payload.append(None)
                out_error.append(None)
                out_trace.append(None)
                continue
            try:
                out_payload.append(func(value))
                out_error.append(None)
                out_trace.append(None)
            except Exception as exc:
                out_payload.append(None)
                out_error.append(f"{type(exc).__name__}: {exc}")
                out_trace.append(traceback.format_exc())
        return pd.DataFrame({"payload": out_payload, "error": out_error, "trace": out_trace})

    return run


def transform_payload(envelopes: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to each envelope's payload; failures become envelope errors.

    ``transform`` returns either the new payload (a string column) or a struct
    ``<payload, error, trace>`` as ``python_transform`` does.  Rows that failed
    an earlier step are left untouched.
    """
    result = transform(F.col("payload"))
    staged = envelopes.withColumn("__transformed", result)
    field_names = [f.name for f in staged.schema["__transformed"].dataType.fields] if hasattr(
        staged.schema["__transformed"].dataType, "fields"
    ) else []
    if "error" in field_names:
        error = F.col("__transformed.error")
        new_payload = F.col("__transformed.payload")
        trace = F.col("__transformed.trace") if "trace" in field_names else F.lit("transform_payload")
    else:
        error = F.lit(None).cast("string")
        new_payload = F.col("__transformed")
        trace = F.lit("transform_payload")
    ok_before = F.col("error_message").isNull()
    failed = ok_before & error.isNotNull()
    out = fail_where(staged, failed, F.concat(F.lit(TRANSFORM_ERROR_PREFIX), error), trace)
    out = out.withColumn("payload", F.when(ok_before & ~failed, new_payload).otherwise(F.col("payload")))
    return out.drop("__transformed")
