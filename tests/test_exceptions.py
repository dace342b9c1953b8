"""Exceptions followed through deliveries, against merging batch by batch. All rows are made up."""

import datetime as dt
import random

import pytest

from retentia.operators import staging
from retentia.params import FEED_PARAMS
from retentia.plans import quarantine
from retentia.plans.exceptions import follow_exceptions
from retentia.sources.landing import RAW_SCHEMAS


def ids_with_exceptions(customers, activity):
    """(type, customer) pairs of the four exception tables."""
    known, typed = staging.stg_customers(customers), staging.stg_activity(activity)
    tables = {
        "conflicting_country": quarantine.conflicting_customers(customers),
        "unknown_country": quarantine.unknown_countries(known, FEED_PARAMS),
        "orphan_activity": quarantine.orphan_activity(typed, known),
        "invalid_interval": staging.activity_quarantine(typed),
    }
    return {(name, r.customer_id) for name, t in tables.items() for r in t.select("customer_id").distinct().collect()}


def unbroken_runs(states):
    """Rows of the history from (batch, pairs) states in order."""
    found = []
    for pair in set().union(*(pairs for _, pairs in states)):
        opened, was = None, False
        for batch, pairs in states:
            if (pair in pairs) != was:
                was = not was
                if was:
                    opened = batch
                else:
                    found.append((*pair, opened, batch))
        if was:
            found.append((*pair, opened, None))
    return sorted(found, key=repr)


def test_no_rows_have_no_history(spark):
    assert follow_exceptions({name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("customers", "activity", "customer_feed", "activity_feed")}).count() == 0
