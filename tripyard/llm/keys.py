"""Keys that tell documents apart by what they hold."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(id_value: Column, text: Column) -> Column:
    """128-bit key of a document's id and text: ids may be null or stand for several texts. Repeated rows share a key."""
    named = F.coalesce(id_value.cast("string"), F.lit("-")).cast("binary")
    return F.unhex(F.md5(F.concat(named, F.lit(b"\n"), F.coalesce(text.cast("binary"), F.lit(b"")))))
