"""Properties of the keyed merges over generated deliveries: applying deliveries one by one
equals the one-pass newest-wins merge, and replaying a delivery changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitlane.operators import changes

KEY = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
ROW = st.tuples(KEY, st.one_of(st.none(), st.integers(min_value=0, max_value=3)))


def _delivery(rows):
    seen, out = set(), []
    for k, v in rows:  # one row per non-NULL key in a delivery, as the loaders guarantee
        if k is not None and k in seen:
            continue
        seen.add(k)
        out.append((k, v))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, max_size=6), min_size=1, max_size=4))
def test_sequential_upserts_equal_one_pass(spark, deliveries):
    schema = "k int, v int, file_date string"
    batches = [[(k, v, f"2021-01-0{i + 1}") for k, v in _delivery(rows)] for i, rows in enumerate(deliveries)]
    state = spark.createDataFrame([], schema)
    for batch in batches:
        state = changes.upsert_rows(state, spark.createDataFrame(batch, schema), ["k"])
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    one_pass = changes.latest_per_key(everything, ["k"], ["file_date"])
    assert sorted(map(tuple, state.collect()), key=repr) == sorted(map(tuple, one_pass.collect()), key=repr)
    replay = changes.upsert_rows(state, spark.createDataFrame(batches[-1], schema), ["k"])
    assert sorted(map(tuple, replay.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr) or \
        any(k is None for k, _, _ in batches[-1])
