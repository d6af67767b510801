"""Audiences as bitmaps, and the mailing list built from several audiences."""

import os

import pytest

from reachline.operators import segments as S


def test_bitmaps_count_any_combination(spark):
    ids = {1: {1, 2, 3, 40_000, -5, 0, 10 ** 12}, 2: {2, 3, 40_000, 10 ** 12, 7}, 3: {3, 7, 40_000}, 4: set()}
    maps = S.member_bitmaps(spark.createDataFrame([(s, c) for s, cs in ids.items() for c in [*cs, *cs]], "segment_id int, customer_id bigint"))
    for any_of, all_of, none_of in [((), (1,), ()), ((), (1, 2), ()), ((), (1, 2, 3), ()), ((1, 3), (), ()), ((1, 3), (2,), ()),
                                    ((), (1,), (3,)), ((1, 2), (), (3,)), ((1,), (2, 4), ()), ((1, 2), (), (3, 1))]:
        want = set.union(*[ids[s] for s in any_of or ids])
        for s in all_of:
            want &= ids[s]
        for s in none_of:
            want -= ids[s]
        assert S.count_members(maps, any_of, all_of, none_of) == len(want), (any_of, all_of, none_of)
