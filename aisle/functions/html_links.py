"""Links of HTML pages, read with a real HTML parser.

Tag and attribute names in any case, quoted or unquoted values and character
entities are handled by the standard library parser; comments and the
contents of script and style elements yield nothing.  The parser runs inside
an Arrow-batched pandas UDF, one page per row, so the pages stay partitioned
across executors.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


class _AnchorHrefs(HTMLParser):
    """Collects the href of every <a> start tag, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        values = {}
        for name, value in attrs:
            # A bare attribute has the empty value; a repeated one keeps the last.
            values[name] = "" if value is None else value
        if "href" in values:
            self.hrefs.append(values["href"])


def anchor_hrefs(html: str | None) -> list[str] | None:
    """The href values of all <a> elements of one page."""
    if html is None:
        return None
    parser = _AnchorHrefs()
    parser.feed(html)
    parser.close()
    return parser.hrefs


# Ship this module's code with the UDFs so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(StringType()))
def _hrefs_udf(pages: pd.Series) -> pd.Series:
    return pages.map(anchor_hrefs)


def hrefs(html: Column) -> Column:
    """ARRAY<STRING> of the page's link targets; NULL for a NULL page."""
    return _hrefs_udf(html)
