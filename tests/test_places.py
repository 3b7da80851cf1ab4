"""Learning where vendor and item stand, on made-up invoice texts."""

from __future__ import annotations

import datetime as dt

from belegfluss.operators.places import learn_places, read_places, reading_accuracy, reviewed_texts


def _text(vendor, item, k):
    form = f"{k} | {item} | {k} St. | {k},50 €" if k % 2 else f"47{k} {item} 1.0{k}0,00 €"
    return f"Kontakt\r\nTelefon 0{k}\r\n\r\nPos | Artikel\r\n{form}\r\n9 | Anderes | 1 St. | 1,00 €\r\n\r\n{vendor} \r\nIBAN DE{k}"


def _tables(spark, n=12):
    docs = [(10 * k, k, _text(f"Firma {k} GmbH", f"Stuhl (A{k})", k)) for k in range(1, n)]
    reviews = [(s + 1, d, f"Firma {d} GmbH", f"Stuhl (A{d})", dt.datetime(2025, 1, d)) for s, d, _ in docs]
    return (spark.createDataFrame(docs + docs[:3], "seq long, doc_id long, text string"),
            spark.createDataFrame(reviews, "seq long, doc_id long, company string, description string, recorded_at timestamp"))


def test_values_are_read_where_reviews_found_them(spark):
    pairs = reviewed_texts(*_tables(spark))
    assert pairs.count() == 11
    places = learn_places(pairs)
    new = [(1, 1, _text("Neu + Söhne", "Tisch [rot]", 3)), (2, 2, _text("Neu + Söhne", "Tisch 80 cm", 4)), (2, 2, _text("Neu + Söhne", "Tisch 80 cm", 4)),
           (3, 3, ""), (4, 4, "ab " * 20_000), (5, 5, None)]
    read = read_places(spark.createDataFrame(new, "seq long, doc_id long, text string"), places)
    assert sorted(tuple(r) for r in read.where("seq < 4 OR seq = 5").collect()) == [
        (1, 1, "Neu + Söhne", "Tisch [rot]"), (2, 2, "Neu + Söhne", "Tisch 80 cm"), (3, 3, None, None), (5, 5, None, None)]
    assert read.count() == 5
    assert {r.field_type: (r.n_texts, r.accuracy) for r in reading_accuracy(pairs, places).collect()} == {
        "company": (11, 1.0), "description": (11, 1.0)}


def test_reviews_meet_the_text_before_them(spark):
    docs, reviews = _tables(spark, 3)
    later = spark.createDataFrame([(12, 1, "later"), (9, 1, "earlier")], docs.schema)
    assert {(r.review, r.upload) for r in reviewed_texts(docs.unionByName(later), reviews).collect()} == {(11, 10), (21, 20)}


def test_nothing_to_learn_from(spark):
    docs, reviews = _tables(spark, 3)
    places = learn_places(reviewed_texts(docs, reviews.limit(0)))
    assert [tuple(r) for r in read_places(docs, places).orderBy("seq").collect()] == [(10, 1, None, None), (20, 2, None, None)]
