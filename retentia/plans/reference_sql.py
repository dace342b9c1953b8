"""Reference SQL (DuckDB dialect) that states what each job returns.

base_models.sql holds the literal model chain; each NAME.sql beside it adds
the query's own CTEs (a leading comma-separated list, optional) and its final
SELECT. These are independent formulations used to test the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

FEED_AS_OF_TEXT = "2024-09-30"


def _read(name: str) -> str:
    return resources.files("retentia.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files("retentia.plans").iterdir()
        if p.name.endswith(".sql") and p.name != "base_models.sql"
    )


MERGED_INPUTS = """merged_customers AS (
    SELECT customer_id, customer_country FROM ({upsert})
),
merged_activity AS (
    SELECT customer_id, subscription_id, from_date, to_date FROM ({merge})
),
"""


def _strip_comments(body: str) -> str:
    return "\n".join(ln for ln in body.splitlines() if not ln.lstrip().startswith("--")).strip()


def _standalone_select(name: str) -> str:
    return _strip_comments(_read(name))


def model_chain(as_of: str = "2024-08-16", merged: bool = False, suffix: str = "") -> str:
    """The base model CTEs, optionally on the feed-merged inputs and with every
    CTE name suffixed (so two builds can sit in one statement)."""
    base = _strip_comments(_read("base_models")).replace("2024-08-16", as_of)
    if merged:
        base = re.sub(r"\bFROM customers\b", "FROM merged_customers", base)
        base = re.sub(r"\bFROM activity\b", "FROM merged_activity", base)
    if suffix:
        names = re.findall(r"^([a-z_]+) AS \(", base, flags=re.M)
        for n in sorted(names, key=len, reverse=True):
            base = re.sub(rf"\b{n}\b", f"{n}{suffix}", base)
    return base


def merged_inputs_sql() -> str:
    return MERGED_INPUTS.format(
        upsert=_standalone_select("upsert_customer_feed"), merge=_standalone_select("merge_activity_feed")
    )


def query_sql(name: str) -> str:
    """Full statement for a query file.

    Markers on the first line: '-- standalone' (used as it is), '-- as_of feed'
    (model chain with the feed-window as_of), '-- merged feed' (model chain on
    the feed-merged inputs with the feed-window as_of), '-- two builds'
    (chains suffixed _old on the raw inputs and _new on the merged inputs,
    both with the feed-window as_of). Otherwise the query's CTEs and SELECT
    follow the default model chain.
    """
    raw = _read(name)
    first = raw.lstrip().splitlines()[0].strip()
    if first == "-- standalone":
        return raw
    body = _strip_comments(raw)
    if first == "-- two builds":
        chains = model_chain(FEED_AS_OF_TEXT, False, "_old") + ",\n" + model_chain(FEED_AS_OF_TEXT, True, "_new")
        return f"WITH {merged_inputs_sql()}{chains}\n{body}"
    if first == "-- merged feed":
        return f"WITH {merged_inputs_sql()}{model_chain(FEED_AS_OF_TEXT, True)}\n{body}"
    if first == "-- as_of feed":
        return f"WITH {model_chain(FEED_AS_OF_TEXT)}\n{body}"
    return f"WITH {model_chain()}\n{body}"
