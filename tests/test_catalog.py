"""Published tables change together, whatever moment a run stops at."""

from __future__ import annotations

import pytest

from flowlake.sources import catalog, files


@pytest.fixture()
def root(spark, scratch_dir):
    spark.conf.set("spark.flowlake.output.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.flowlake.output.dir")


class Stop(BaseException):
    """Stands for a killed run: no handler of the library may run after it."""


def publish(spark, layer, n):
    catalog.publish(spark, layer, {"a": spark.range(n), "b": spark.range(n)}, mode="overwrite", buckets={"a": ["id"]}, num_buckets=2)


def counts(spark, layer):
    return [catalog.read_published(spark, layer, name).count() for name in "ab"]


@pytest.mark.parametrize("step", range(9))
def test_a_stop_at_any_step_leaves_all_old_or_all_new_tables(spark, root, monkeypatch, step):
    layer = f"stop{step}"
    publish(spark, layer, 3)
    done, sql, create = [], spark.sql, files.create_text

    def count_step(act):
        def run(*args, **kwargs):
            if len(done) == step:
                raise Stop
            done.append(1)
            return act(*args, **kwargs)

        return run

    monkeypatch.setattr(type(spark), "sql", lambda self, *a, **k: count_step(sql)(*a, **k))
    monkeypatch.setattr(files, "create_text", count_step(create))
    stopped = False
    try:
        publish(spark, layer, 5)
    except Stop:
        stopped = True
    monkeypatch.undo()
    seen = counts(spark, layer)
    assert seen in ([3, 3], [5, 5]) and (stopped or seen == [5, 5])
    names = {n: spark.table(f"{layer}.{n}").count() for n in "ab" if spark.catalog.tableExists(f"{layer}.{n}")}
    assert len(set(names.values())) <= 1  # SQL names may be missing, but never mix versions
    publish(spark, layer, 7)
    assert counts(spark, layer) == [7, 7] == [spark.table(f"{layer}.{n}").count() for n in "ab"]


def test_tables_of_a_layer_keep_their_own_versions(spark, root):
    publish(spark, "own", 2)
    catalog.publish(spark, "own", {"c": spark.range(4)})
    assert [*counts(spark, "own"), catalog.read_published(spark, "own", "c").count()] == [2, 2, 4]
    with pytest.raises(catalog.TableExistsError):
        catalog._replace_manifest(spark, "own", {"c": "x"}, "errorifexists")  # another run was faster
    spark.sql("DROP TABLE own.a")  # as in a session with a fresh catalog
    assert counts(spark, "own") == [2, 2]


def test_only_old_versions_that_are_not_current_go(spark, root):
    for n in (1, 2, 3):
        publish(spark, "aged", n)
    catalog._OWN_VERSIONS.discard(sorted(catalog._OWN_VERSIONS, key=lambda f: f.rsplit("/", 1)[-1])[-2])  # as if another run had made it
    assert {r.state for r in catalog.remove_old_versions(spark, ["aged"], 3600).collect()} == {"current", "young"}
    states = [(r.tables, r.state) for r in catalog.remove_old_versions(spark, ["aged", "none"], 0).orderBy("version").collect()]
    assert states == [([], "removed"), ([], "foreign"), (["a", "b"], "current")]
    assert len(files.list_dirs(spark, f"{root}/aged")) == 2 and counts(spark, "aged") == [3, 3]
