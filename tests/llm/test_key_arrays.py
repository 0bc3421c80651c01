import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from metric_windows.llm import key_arrays
from metric_windows.llm.key_arrays import ArrayLookup, factorize, factorize_bounded

KEYS = st.lists(
    st.integers(0, 20)
    | st.integers(0, 2**64 - 1)
    | st.integers(0, 15).map(lambda high_bits: high_bits << 60)
)


def reference_factorize(keys):
    code_by_key = {}
    codes = [code_by_key.setdefault(key, len(code_by_key)) for key in keys]
    return [list(code_by_key), codes]


def assert_matches_dict(keys, extra_keys):
    assert [
        array.tolist() for array in factorize(np.array(keys, np.uint64))
    ] == reference_factorize(keys)
    index_by_key = {key: index for index, key in enumerate(keys)}
    lookup = ArrayLookup(
        np.fromiter(index_by_key, np.uint64),
        np.fromiter(index_by_key.values(), np.int64),
        -1,
    )
    query_keys = [0, *keys, *extra_keys]
    assert lookup.get(np.array(query_keys, np.uint64)).tolist() == [
        index_by_key.get(key, -1) for key in query_keys
    ]


@settings(deadline=None)
@given(KEYS, KEYS)
def test_factorize_and_lookup_match_dict(keys, extra_keys):
    assert_matches_dict(keys, extra_keys)


def test_handles_many_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 150_000, np.uint64).tolist()
    assert_matches_dict(keys[:100_000] + keys[:100_000:3], keys[100_000:])


def test_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(key_arrays, "_ODD_FACTOR", 1)
    assert_matches_dict([*range(40), *range(30, 0, -3)], [40, 41])


@settings(deadline=None)
@given(st.lists(st.integers(0, 49)))
def test_factorize_bounded_assigns_codes_in_first_seen_order(values):
    assert [
        array.tolist() for array in factorize_bounded(np.array(values, np.int32), 50)
    ] == reference_factorize(values)
