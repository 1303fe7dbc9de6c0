"""DuckDB SQL that states what some jobs return, used to test them.

Each ``.sql`` file lives beside the job it describes.  A line
``-- include: <path>`` pulls in a shared block of CTEs (paths are relative to
this package), so the statements handed out here are complete.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _expand(path: Path, seen: tuple[Path, ...] = ()) -> str:
    if path in seen:
        raise ValueError(f"include cycle at {path}")
    out = []
    for line in path.read_text(encoding="utf-8").splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            out.append(_expand(_ROOT / stripped.split(":", 1)[1].strip(), (*seen, path)))
        else:
            out.append(line)
    return "\n".join(out)


def sql_text(relative_path: str) -> str:
    """The complete SQL of ``relative_path`` (e.g. ``operators/scenario_metrics.sql``)."""
    return _expand(_ROOT / relative_path)
