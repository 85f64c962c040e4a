"""Report formatting: comma-separated fields, with arrays rendered as `['a', 'b']`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType


def format_report_line(df: DataFrame) -> Column:
    """Format each row of `df` as a single line of text.

    Values are not escaped. Nulls are rendered as `None` and line breaks are replaced with spaces.
    """
    fields = [
        _format_value(df[field.name], field.dataType, quoted=False)
        for field in df.schema
    ]
    return F.replace(
        F.replace(F.concat_ws(",", *fields), F.lit("\r"), F.lit(" ")),
        F.lit("\n"),
        F.lit(" "),
    )


def _format_value(value: Column, data_type: DataType, quoted: bool) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda x: _format_value(x, data_type.elementType, quoted=True)
        )
        text = F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
    elif isinstance(data_type, StringType) and quoted:
        text = F.concat(F.lit("'"), value, F.lit("'"))
    elif isinstance(data_type, BooleanType):
        text = F.initcap(value.cast("string"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("None"))
