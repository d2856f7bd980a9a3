"""Test data for one evening of TV viewing, small enough to verify by hand.

Between 19:00 and 20:00, person 1 (female, weight 100) watches channel X for 30 minutes. Person 2
(male, 100) watches X for 10 minutes, Y for 30 and X for 10 more. Person 3 (female, 300) watches Y
for 30 minutes, and person 4 (male, 500) has a session with a null channel. The next two days have
no viewing, and person 2 is no longer in the panel.
"""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from panelwright.functions.dates import DateFilter
from panelwright.operators.tv.intervals import TimeWindow
from panelwright.operators.tv.viewing import TvScope
from tests.tables import DAY, airing, make_catalog_entry, person, session, write_tables

X, Y = 101, 102
EVENING_HOURS = (TimeWindow("19:00", "20:00"),)
FIRST_DAY_SCOPE = TvScope(DateFilter([(DAY, DAY)]))


def write_evening_tables(output_dir: Path) -> str:
    panel = [
        person(
            1, 100, sex=2, age=20, household_id=1, household_weight=70, city="North"
        ),
        person(2, 100, age=45, household_id=1, household_weight=60, city="South"),
        person(3, 300, sex=2),
        person(4, 500),
    ]
    for offset, day_type in ((1, "W"), (2, "H")):
        day = DAY + timedelta(days=offset)
        panel += [
            person(person_id, weight, day, day_type=day_type)
            for person_id, weight in ((1, 150), (3, 300), (4, 550))
        ]
    viewing = [
        session(1, X, "18:50", "19:20"),
        session(1, X, "19:15", "19:30"),
        session(1, X, "19:15", "19:30"),
        session(2, X, "19:00", "19:10"),
        session(2, Y, "19:10", "19:40", location_code=4),
        session(2, X, "19:40", "19:50"),
        session(3, Y, "19:30", "20:30", platform=3, playback=2),
        session(4, None, "19:00", "19:10"),
        session(4, X, "19:30", "19:00"),
        session(4, X, "19:30", None),
        session(9, X, "19:00", "20:00"),
    ]
    product_one = {"advertiser": "Acme", "brand": "One"}
    product_two = {"advertiser": "Acme", "brand": "Two", "category": "TEA"}
    spot_fields = {"program_airing_id": 10, "issue_status": "R"}
    prices = {
        "cost_min_rub": 90,
        "cost_min_usd": 1,
        "cost_grp_rub": 180,
        "cost_grp_usd": 2,
    }
    first_spot_fields = {
        "duration_rule": "A",
        "expected_s": 40,
        **{name: Decimal(price) for name, price in prices.items()},
    }
    airings = [
        airing(10, "program", X, "19:00", "20:00", title="News", genre="NEWS"),
        airing(11, "program", Y, "19:00", "20:00", title="Match", genre="SPORT"),
        airing(
            20,
            "break",
            X,
            "19:09:30",
            "19:10:30",
            program_airing_id=10,
            distribution="N",
            pricing="GRP",
        ),
        airing(
            30,
            "spot",
            X,
            "19:09:30",
            "19:10:00",
            break_airing_id=20,
            products=[product_one],
            **spot_fields,
            **first_spot_fields
        ),
        airing(
            31,
            "spot",
            X,
            "19:10:00",
            "19:10:30",
            break_airing_id=20,
            products=[product_one, product_two, None],
            **spot_fields
        ),
        airing(32, "spot", X, "19:45:00", "19:45:30", **spot_fields),
    ]
    catalog = [
        make_catalog_entry(X, "channel", "X", holding="H", buying_audience={"sex": 1}),
        make_catalog_entry(
            Y,
            "channel",
            "Y",
            holding="H",
            themes=["film", "kids", "film"],
            is_thematic=True,
            city="North",
        ),
    ]
    return write_tables(
        output_dir,
        panel_day=panel,
        tv_viewing=viewing,
        tv_airing=airings,
        media_catalog=catalog,
    )
