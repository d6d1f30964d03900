from seasonscope.sources.pages import parse_files


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_a_body_with_text_after_its_object_has_failed(spark):
    # Bodies made up for the test; some are broken on purpose.
    bodies = ['{"data": [{"a": 1}], "pagination": {"last_visible_page": 3}}', ' {"data": []}\n', '{"data": []} junk',
              '{"data": []}, {"data": []}', '{"data": []}, null', '{"data": [', "[]", "", None]
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "page_id int, http_status int, body string")
    found = {r.page_id: (r.failed, r.has_data, r.last_visible_page) for r in parse_files(pages, with_records=False).collect()}
    assert found == {0: (False, True, 3), 1: (False, True, None)} | {i: (True, False, None) for i in range(2, 9)}
