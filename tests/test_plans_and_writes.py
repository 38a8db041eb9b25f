"""Plan shape of the reports, and the writing jobs: reruns replace, layouts are as documented."""

from __future__ import annotations

import glob
import os
import re
import tempfile

import pytest
from grocerlens.operators.name_matches import customer_name_matches
from grocerlens.sources.tables import  read_orders


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_entries_are_not_sent_whole_to_every_task(spark, sf01):
    assert "BroadcastHashJoin" not in physical_plan(customer_name_matches(read_orders(spark, sf01)))
