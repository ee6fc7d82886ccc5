"""Structured Streaming jobs over a landing folder of sales extract files."""

from tierhouse.streaming.sales_stream import (
    daily_revenue_stream,
    ingest_sales_stream,
    sales_file_stream,
    weekly_revenue_watermarked,
)

__all__ = ["daily_revenue_stream", "ingest_sales_stream", "sales_file_stream", "weekly_revenue_watermarked"]
