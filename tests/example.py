"""A five-member, two-website example warehouse, small enough to check by hand.

webA has ads 1 'search' and 2 'spring_sale', site 1 'main' and tiers 1 'V9' and 2 'V10';
webB has only tier 1 'V9'. Every member has level 'L1'. Days 1-3 are 20240101-20240103.
All values are made up for the tests.
"""

from helpers import table

D1, D2, D3, D4 = "20240101", "20240102", "20240103", "20240104"


def member(uid, site, ad_id, time=D1, **kw):
    values = dict(
        uid=uid, ad_id=ad_id, birthday=None, email=None, fullname="Axx", iconurl=None, lastlogin=None,
        mailaddr=None, memberlevel="L1", password="******", paymoney=None, phone=None, qq=None,
        register="2023-12-01", regupdatetime=None, unitname=None, userip=None, zipcode=None, time=time, website=site,
    )
    values.update(kw)
    return tuple(values.values())


def registration(uid, site, regsource, name, websiteid, time=D1):
    return (uid, "k", "http://example.test/reg", "u", "2023-12-01", None, "1", regsource, name, websiteid, time, site)


def build(spark, payment_rows=None):
    members = table(
        spark, "members",
        [member(1, "webA", 1), member(2, "webA", 2), member(3, "webA", 9), member(4, "webA", 1), member(1, "webB", 1)],
    )
    regs = table(
        spark, "registrations",
        [
            registration(1, "webA", "1", "PC", 1),
            registration(2, "webA", "4", "WeChat", 1),
            registration(3, "webA", "7", "other", 9),
            registration(1, "webB", "2", "Mobile", 1),
        ],
    )
    payments = table(
        spark, "payments",
        payment_rows
        or [
            (1, "10", 1, 1, D1, "webA"), (1, "20", 1, 2, D2, "webA"), (1, "30", 1, 1, D3, "webA"),
            (2, "60", 1, 1, D1, "webA"), (3, "7", 1, 9, D2, "webA"), (1, "5", 1, 1, D1, "webB"),
        ],
    )
    ads = table(spark, "ads", [(1, "search", "webA"), (2, "spring_sale", "webA"), (2, "spring_sale", "webA")])
    sites = table(spark, "sites", [(1, "main", "http://main.example.test", 0, "2023-01-01", "ops", "webA")])
    tier_row = ("2023-01-01", "2099-01-01", "2023-06-01", "10", "0", "V10", "ops")
    tiers = table(
        spark, "tiers",
        [(1, "V9", *tier_row, "webA"), (2, "V10", *tier_row, "webA"), (1, "V9", *tier_row, "webB"), (1, "V9", *tier_row, "webB")],
    )
    return dict(members=members, registrations=regs, payments=payments, ads=ads, sites=sites, tiers=tiers)
