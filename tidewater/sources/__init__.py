"""Readers and writers for the tracker topic, the tracker archive and line streams."""

from tidewater.sources.tables import read_table, TABLE_SCHEMAS
from tidewater.sources.topic import (
    TOPIC_SCHEMA, kafka_topic_stream, from_kafka_records, topic_file_stream,
)
from tidewater.sources.archive import (
    ARCHIVE_PARTITIONS, read_archive_text, write_archive_text,
)
from tidewater.sources.lines import LINE_SCHEMA, line_file_stream

__all__ = [
    "read_table", "TABLE_SCHEMAS", "TOPIC_SCHEMA", "kafka_topic_stream",
    "from_kafka_records", "topic_file_stream", "ARCHIVE_PARTITIONS",
    "read_archive_text", "write_archive_text", "LINE_SCHEMA", "line_file_stream",
]
