"""tickwire: Spark jobs for ingesting JSON market-quote streams.

Messages arrive on a topic (or as landed feed frames). The library decodes,
validates, filters and normalises them, and delivers them to last-write-wins
keyed tables, wide-column cell tables, append-only document tables, hourly
text logs and the console. Every transform is a plain DataFrame -> DataFrame
function that works on batch and streaming DataFrames alike.
"""

__version__ = "0.1.0"
