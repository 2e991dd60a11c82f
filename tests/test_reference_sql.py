"""Every query with reference SQL returns exactly the SQL's rows (as a bag)."""

import pytest

from shopstream.plans import candidate_jobs
from tests.compare import duck


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_enrich_by_group_picks_a_category_of_the_group(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    allowed = {
        (r[0], r[1]): (r[2], r[3], r[4], r[5], set(r[6]))
        for r in duck(folder).execute(candidate_jobs.ENRICH_BY_GROUP_CHECK_SQL).fetchall()
    }
    got = {(r.seq, r.pos): r for r in candidate_jobs.enrich_by_group(spark, folder).collect()}
    assert set(got) == set(allowed)
    for key, r in got.items():
        rec_key, sim, score, l4, cats = allowed[key]
        assert (r.rec_key, r.sim_gds_id, r.l4_gds_group_cd) == (rec_key, sim, l4)
        assert r.catgroup3_id in cats
