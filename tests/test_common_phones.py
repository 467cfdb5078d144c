"""Counting the accounts of common phones by time gives what joining them would."""

import pytest

from creditmesh.operators import network
from creditmesh.operators.entities import active_applications
from creditmesh.plans.context import Inputs
from creditmesh.plans.network import applied, overdue_rate, relative_rate


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    """Here two accounts make a phone common."""
    inp = Inputs(spark, sf001)
    inp.common = 1
    inp.store("apps", "events", "repayments", "neighbours", "loans")
    assert inp.common_neighbours.count() > 100
    return inp


def same(a, b):
    rows = sorted(map(tuple, a.collect()), key=repr)
    return len({r[2:] for r in rows}) > 1 and rows == sorted(map(tuple, b.collect()), key=repr)


def test_applicants(inputs):
    assert same(applied(inputs, 90), network.neighbours_applied(inputs.apps, inputs.nb_apps, 90))
    rolling = network.rolling_approval_rate(network.daily_approvals(active_applications(inputs.tables.applications)))
    assert same(relative_rate(inputs, rolling, 200), network.relative_approval_rate(inputs.apps, inputs.nb_apps, rolling, 200))


def test_borrowers(inputs):
    assert same(overdue_rate(inputs), network.neighbour_overdue_rate(inputs.apps, inputs.nb_repayments))
    assert same(network.neighbour_max_overdue(inputs.apps, inputs.few_worst), network.neighbour_max_overdue(inputs.apps, inputs.nb_repayments))


def test_borrowers_as_of(inputs):
    args = inputs.apps, inputs.neighbours, inputs.loans, inputs.tables.repay_history
    assert same(network.neighbour_overdue_rate_as_of(*args, common=1), network.neighbour_overdue_rate_as_of(*args, common=10**6))


def test_common_phones_are_not_joined(inputs):
    common = {r.phone for r in inputs.common_phones.collect()}
    for rows in (inputs.few_apps, inputs.few_repayments):
        assert not common & {r.phone for r in rows.select("phone").distinct().collect()}
