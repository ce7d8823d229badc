"""Helpers for reading published reports as plain text."""

from pathlib import Path

from touchline.sources.snapshots import get_current_snapshot


def text_in(directory: str) -> str:
    return "".join(
        file.read_text("utf-8")
        for file in sorted(Path(directory.removeprefix("file:")).glob("*.txt"))
    )


def render_all_reports(spark, root) -> str:
    """Return the concatenated text of every gameweek's reports in the current snapshot."""
    return "".join(
        map(text_in, get_current_snapshot(spark, root).folders("reports").values())
    )
