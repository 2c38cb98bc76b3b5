import pytest

from drivelens.plans import audit as audit_jobs
from tests.compare import rows_of_spark


def brute_force_site_variants(names):
    """Site spellings grouped by NFC form, case folded, whitespace collapsed."""
    import re
    import unicodedata

    groups = {}
    for n in names:
        if n is None:
            continue
        key = unicodedata.normalize("NFC", re.sub(r"[ \t\n\r\f\v]+", " ", n).strip(" ")).casefold()
        groups.setdefault(key, []).append(n)
    out = []
    for spellings in groups.values():
        distinct = sorted(set(spellings))
        if len(distinct) > 1:
            out.append((min(distinct), tuple(distinct), len(distinct), len(spellings)))
    return out


def test_site_name_variants_match_brute_force(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        names = [r.site_name for r in spark.read.parquet(f"{folder}/telemetry.parquet").select("site_name").collect()]
        got = rows_of_spark(audit_jobs.site_name_variants(spark, folder))
        assert sorted(got) == sorted(brute_force_site_variants(names))


def test_site_name_variants_on_made_up_names(spark):
    import unicodedata

    # Made-up site names: composed and decomposed accents, case, tabs and padding.
    composed = "Estação Norte"
    names = [composed, unicodedata.normalize("NFD", composed), "ESTAÇÃO\tnorte", " estação norte ",
             "Harbour Gate 3", "Harbour Gate 3", "Quay 1", None]
    df = spark.createDataFrame([(n,) for n in names], "site_name string")
    from drivelens.operators.audit import site_name_variants

    got = rows_of_spark(site_name_variants(df))
    assert got == brute_force_site_variants(names)
    assert got[0][2] == 4 and got[0][3] == 4
