from folio.sources.snapshots import snapshot_children, snapshot_parents, unreadable

# A made-up page shaped like a rarities set page.
PAGE = """<span class="t12g">Spring Promos</span>
<div><a>Inserts</a><a>Later anchor</a>
<table>
<tr class="tabeg"><td>CARDNAME</td><td>DATE</td><td>INFO</td><td></td></tr>
<tr><td> Red <b>Widget</b> </td><td>2004-07</td><td>one<br>two</td><td>x</td><td>surplus</td></tr>
<tr><td> </td><td>2005</td><td>dropped</td></tr>
<tr><td>Small &amp; Ring</td></tr>
</table></div>
<table><tr><td>not marked</td></tr><tr><td>row</td></tr></table>"""


def test_snapshot_readers_on_odd_bodies(spark):
    # Made-up snapshot bodies: good, truncated, empty, cards not an array, escaped star.
    files = spark.createDataFrame([
        ("A.json", '  {"id": "i", "code": "A", "name": "N", "source_id": "s", "cards": '
                   '[{"id": "c1", "collector_number": "1\\u2605"}, {"name": null}]}\n'),
        ("B.json", '{"id": "j", "cards": [{"id": "c2"'),
        ("C.json", ""),
        ("D.json", '{"id": "k", "cards": "nope"}'),
        ("E.json", '[1, 2]'),
    ], "path string, body string")
    parents = {r.path: r for r in snapshot_parents(files).collect()}
    assert set(parents) == {"A.json", "D.json"}
    children = snapshot_children(files).collect()
    assert [(c.path, c.pos, c.id, c.collector_number) for c in children] == [
        ("A.json", 0, "c1", "1★"), ("A.json", 1, None, None)]
    assert {r.path for r in unreadable(files).collect()} == {"B.json", "C.json", "E.json"}
