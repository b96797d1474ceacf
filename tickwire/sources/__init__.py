"""Sources: topic records, landed feed frames and the stored tables."""

from tickwire.sources.tables import read_table, stream_table, table_path
from tickwire.sources.topic import read_topic, topic_options

__all__ = ["read_table", "stream_table", "table_path", "read_topic", "topic_options"]
