"""Text expressions: zone keys, raw-zone folder paths and name normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trafficlake.functions.time import event_date_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_key(zone="zone") -> Column:
    """Folder-safe zone key: each space (U+0020) replaced by '_', nothing else changed."""
    return F.replace(_col(zone), F.lit(" "), F.lit("_"))


def legacy_partition_path(root: str, text="event_time", zone="zone") -> Column:
    """``<root>/<date text>/<zone key>``; NULL when time or zone is NULL.

    ``concat`` rather than ``concat_ws`` so that a missing part never vanishes.
    """
    return F.concat(F.lit(root.rstrip("/")), F.lit("/"), event_date_text(text), F.lit("/"), zone_key(zone))


def normalize_name(names) -> Column:
    """Unicode NFC, white space trimmed and collapsed to single spaces, lower case.

    Spark has no built-in Unicode normalization, so this runs as a pandas UDF;
    callers apply it to distinct values only, never to every reading.  The
    function body is self-contained so that workers need not import this
    package.
    """

    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            if s is None:
                return None
            return " ".join(ud.normalize("NFC", s).split()).lower()

        return values.map(one)

    return F.pandas_udf(normalize, StringType())(_col(names))
