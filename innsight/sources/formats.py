"""File format names.

Spark's Avro reader is an external module; where the ``avro`` short name is
not registered, the fully qualified class name still resolves it.
"""

from __future__ import annotations

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

_ALIASES = {"avro": AVRO_CLASS}


def resolve_format(name: str) -> str:
    """Map a short format name to one every Spark build can load."""
    return _ALIASES.get(name.lower(), name)
