"""Input source configuration: path, format and reader options."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Source:
    """An input data source.

    Attributes:
        path: A file, directory or glob. The province and state streams also accept message sources,
            such as the ``"kafka"`` format, which use an empty path and one line per ``value``.
        format: ``"text"`` for a feed's raw delimited files, or a table format such as
            ``"parquet"`` for the feed's table. Posts also support ``"linewise"``.
        options: Spark reader options, such as ``maxBytesPerTrigger``.
    """

    path: str
    format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)
