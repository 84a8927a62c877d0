"""Reference SQL implementations of the named queries, for cross-checking on small datasets.

They target DuckDB, favour clarity over scalability, and expect each table to be registered as a
view of the same name. Each query's statement is in the ``sql`` directory next to its code.

This directory holds the shared fragments. ``{{ kept }}`` expands to the fragment of that name.
In ``{{ incidents | strictly_timed }}``, each fragment takes the preceding relation as ``$input``.
"""

import functools
import re
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{ (.+?) \}\}")


@functools.cache
def available() -> dict[str, Path]:
    """Map the name of each query that has reference SQL to its file path."""
    return {
        path.stem: path for path in sorted(_FRAGMENTS_DIR.parent.glob("*/sql/*.sql"))
    }


def load_statement(query_name: str) -> str:
    return expand_placeholders(available()[query_name].read_text(encoding="utf-8"))


def expand_placeholders(template: str) -> str:
    """Replace placeholders with the shared SQL fragments they reference."""
    return _PLACEHOLDER.sub(
        lambda match: _chain_fragments(match[1].split(" | ")), template
    )


def _chain_fragments(names: list[str]) -> str:
    relation = ""
    for name in names:
        fragment_path = _FRAGMENTS_DIR / f"{name}.sql"
        if fragment_path.exists():
            fragment_sql = expand_placeholders(
                fragment_path.read_text(encoding="utf-8")
            )
            relation = f"(\n{fragment_sql})".replace("$input", relation)
        else:
            relation = name
    return relation
