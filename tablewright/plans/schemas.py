"""Declared schemas of the feeds, so that no stream depends on what its first file happens to hold."""

from pyspark.sql import types as T


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in columns.items()])


TILL_RECORDS = _schema(
    record_id=T.LongType(), store_id=T.LongType(), sold_at=T.TimestampNTZType(), product_category=T.StringType(), region_name=T.StringType(),
    sales_amount=T.DoubleType(), units_sold=T.LongType(), customer_satisfaction=T.DoubleType(), marketing_spend=T.DoubleType(),
    temperature=T.DoubleType(), store_size=T.StringType(), promotion_active=T.BooleanType(), loaded_at=T.TimestampNTZType(), note=T.StringType())

DOOR_COUNTS = _schema(sensor_id=T.LongType(), store_id=T.LongType(), counted_on=T.DateType(), visitors=T.LongType(), door=T.StringType(),
                      reported_at=T.TimestampNTZType())
