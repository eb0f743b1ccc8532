import random
import re

import pytest

from pulsegraph.functions import common


def exchanges(df):
    return re.findall(r"hashpartitioning\(([^()]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_a_task_ranks_a_million_pairs_at_most(spark):
    assert common.tasks_for(spark, 90_000_000) >= 90
