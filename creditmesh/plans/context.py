"""Shared inputs of the jobs, each derived once per job from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import cleaning, entities, network
from creditmesh.sources.stages import run_folder, store_stage
from creditmesh.sources.tables import TableSet
from creditmesh.sources.warehouse import as_date


class Inputs:
    """Lazily derived DataFrames shared by the feature jobs of one run.

    ``as_of`` is the snapshot day of borrowers, repayments and aliases.
    """

    #: A phone registered by more accounts than this is common: applications are not joined to them.
    common = 50

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, apply_day=None):
        self.spark = spark
        self.tables = TableSet(spark, root)
        self.as_of = as_date(as_of)
        self.apply_day = as_date(apply_day) if apply_day is not None else None

    @cached_property
    def calls(self) -> DataFrame:
        return cleaning.clean_calls(self.tables.call_logs)

    @cached_property
    def book(self) -> DataFrame:
        books, slots = self.tables.address_books, self.tables.contact_slots
        if self.apply_day is not None:
            books, slots = (t.join(self.apps, ["user_id", "channel"], "left_semi") for t in (books, slots))
        return cleaning.book_phones(books, slots)

    @cached_property
    def aliases(self) -> DataFrame:
        return entities.alias_phones(self.tables.borrowers, self.as_of)

    @cached_property
    def all_apps(self) -> DataFrame:
        return entities.application_keys(self.tables.applications)

    @cached_property
    def apps(self) -> DataFrame:
        """The applications features are computed for: all, or those of ``apply_day``."""
        if self.apply_day is None:
            return self.all_apps
        return self.all_apps.where(F.to_date("apply_ts") == F.lit(self.apply_day))

    @cached_property
    def events(self) -> DataFrame:
        return entities.application_events(self.tables.applications, self.tables.borrowers, self.as_of)

    @cached_property
    def loans(self) -> DataFrame:
        return entities.loan_events(self.tables.loans, self.tables.borrowers, self.as_of)

    @cached_property
    def repayments(self) -> DataFrame:
        return entities.repayment_events(self.tables.repay_plan, self.tables.loans, self.tables.borrowers, self.as_of)

    @cached_property
    def neighbours(self) -> DataFrame:
        partners = self.app_calls.select("credit_id", "channel", "phone")
        return entities.application_neighbours(self.apps, partners, self.book, self.aliases)

    @cached_property
    def app_calls(self) -> DataFrame:
        return network.application_calls(self.apps, self.calls)

    @cached_property
    def second_hop_calls(self) -> DataFrame:
        """The calls of every applicant whom the applications of this run have called."""
        if self.apply_day is None:
            return self.app_calls
        called = network.called_applicants(self.all_apps, self.events, self.app_calls)
        return network.application_calls(called, self.calls)

    @cached_property
    def nb_repayments(self) -> DataFrame:
        return entities.neighbour_repayments(self.neighbours, self.repayments)

    @cached_property
    def nb_worst(self) -> DataFrame:
        """Of the neighbours' loans, those that matter for the worst overdue up to some time."""
        return entities.neighbour_repayments(self.neighbours, network.rising_overdue(self.repayments))

    @cached_property
    def nb_apps(self) -> DataFrame:
        return entities.neighbour_applications(self.neighbours, self.events)

    @cached_property
    def common_phones(self) -> DataFrame:
        return F.broadcast(entities.common_phones(self.tables.borrowers, self.as_of, self.common))

    @cached_property
    def common_neighbours(self) -> DataFrame:
        return self.neighbours.join(self.common_phones, "phone", "left_semi")

    @cached_property
    def few_repayments(self) -> DataFrame:
        """The neighbours' loans, without those of common phones."""
        own = self.neighbours.join(self.common_phones, "phone", "left_anti")
        return entities.neighbour_repayments(own, self.repayments)

    @cached_property
    def few_worst(self) -> DataFrame:
        """The same, with the loans of common phones that matter for the worst overdue up to some time."""
        shared = self.repayments.join(self.common_phones, F.col("mobile") == F.col("phone"), "left_semi")
        worst = entities.neighbour_repayments(self.common_neighbours, network.rising_overdue(shared))
        return self.few_repayments.unionByName(worst)

    @cached_property
    def few_apps(self) -> DataFrame:
        """The neighbours' own applications, without those of common phones."""
        own = self.neighbours.join(self.common_phones, "phone", "left_anti")
        return entities.neighbour_applications(own, self.events)

    def store(self, *names: str) -> "Inputs":
        """Write the named inputs, which a job reads several times, and read them back."""
        folder = run_folder(self.spark)
        for name in names:
            setattr(self, name, store_stage(getattr(self, name), f"{folder}/{name}"))
        return self

    # Inputs read by more than one feature, in dependency order; each stage reads only
    # earlier stages. Aliases and loans are read once and are not staged.
    STAGES = [
        "all_apps", "apps", "events", "repayments", "book",
        "app_calls", "second_hop_calls", "neighbours", "few_repayments", "few_apps",
    ]

    def stage(self) -> "Inputs":
        """Write every shared input once, to a folder of this run, and read it back.

        Each raw table is then scanned once per run however many features use it,
        and a lost executor recomputes from the stages rather than the raw tables.
        """
        folder = run_folder(self.spark)
        same = {"apps": "all_apps", "second_hop_calls": "app_calls"} if self.apply_day is None else {}
        for name in self.STAGES:
            stored = getattr(self, same[name]) if name in same else store_stage(getattr(self, name), f"{folder}/{name}")
            setattr(self, name, stored)
        return self
