"""Type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, lit, octet_length, size, when

from fixledger.functions.dates import parse_timestamp
from fixledger.functions.expressions import first_matching_label, non_null_array
from fixledger.functions.numbers import UNSIGNED_NUMBER
from fixledger.functions.text import is_one_of, matches, strip

VALUE_CLASSES = ("bool", "int", "double", "datetime", "string")


def classify_value(text: Column) -> Column:
    """Classify stripped text as 'blank' or the first match in ``VALUE_CLASSES``. An int must fit in 32 bits."""
    cases = {
        "blank": text.isNull() | (text == ""),
        "bool": (octet_length(text) < 8) & is_one_of(text, ["true", "false"]),
        "int": matches(text, r"[+-]?\d+") & text.try_cast("int").isNotNull(),
        "double": matches(text, f"[+-]?{UNSIGNED_NUMBER}"),
        "datetime": parse_timestamp(text).isNotNull(),
    }
    return first_matching_label(cases, "string")


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values in each class and infer the narrowest common type, per group and column."""
    counts = (
        df.unpivot(list(by), list(columns), "column_name", "text")
        .withColumn("text", strip("text"))
        .withColumn("kind", classify_value(col("text")))
        .groupBy(*by, "column_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"{kind}_count")
                for kind in ("blank", *VALUE_CLASSES)
            )
        )
    )
    seen_types = non_null_array(
        when(col(f"{kind}_count") > 0, kind) for kind in VALUE_CLASSES
    )
    common_type = when(size(seen_types) <= 1, get(seen_types, 0)).when(
        seen_types == lit(["int", "double"]), "double"
    )
    return counts.withColumn("inferred_type", common_type.otherwise("string"))
