"""Skill-stack mining and duplicate detection over the current postings."""

from __future__ import annotations

from talentflow.operators import duplicates as D, mining as MI
from talentflow.plans.modelling import marts_of


def three_skill_stacks(spark, root, min_support: float = 0.01):
    return MI.three_skill_stacks(marts_of(spark, root), min_support)


def skill_association_rules(spark, root, min_support: float = 0.01, min_confidence: float = 0.3):
    return MI.skill_association_rules(marts_of(spark, root), min_support, min_confidence)


def cross_board_duplicates(spark, root):
    return D.cross_board_duplicates(marts_of(spark, root).postings)


def duplicate_posting_clusters(spark, root):
    return D.duplicate_posting_clusters(marts_of(spark, root).postings)


def near_duplicate_descriptions(spark, root, threshold: float = 0.8):
    return D.near_duplicate_descriptions(marts_of(spark, root).postings, threshold)
