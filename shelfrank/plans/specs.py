"""The managed list types, as data.

A bucket whose description equals one of these types exactly (case, spaces,
tabs and line breaks count) is refreshed with the rule of that type.  Each rule
is a setting of one of four computations in :mod:`shelfrank.operators`:

* ``new``: newest titles among the newest copies, dated by the title's newest
  call number;
* ``new_pool``: the same, dated within the pool of copies (branch lists);
* ``returned``: titles among the latest check-ins;
* ``borrowed``: titles by number of loans in a trailing window.

A new list type is a new :class:`ListSpec`; its tests may be any Column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from ..functions import predicates as P

NameTest = Callable[[Column], Column]
CopyTest = Callable[[], Column]


@dataclass(frozen=True)
class ListSpec:
    key: str                      # query name of the list
    description: str              # bucket description that selects it
    family: str                   # new, new_pool, returned or borrowed
    level: str                    # all, system or branch
    location: str | None = "full"  # full: three flags; visible: opac_visible; None: no test
    location_name: NameTest | None = None
    location_owned: bool = False  # location owning_lib must be in scope
    copy_test: CopyTest | None = None
    non_serial: bool = False
    in_years: bool = False
    title_owned: bool = False     # some call number of the title owned in scope
    years: tuple[int, ...] = P.DEFAULT_YEARS
    days: int | None = None
    pool_size: int | None = 300
    limit: int = 100

    @property
    def scoped(self) -> bool:
        return self.level != "all"

    def but(self, **changes) -> "ListSpec":
        return replace(self, **changes)


def _excl_all(name: Column) -> Column:
    return P.equals_none(name, P.EXCLUDE_ALL)


def _excl_system(name: Column) -> Column:
    return P.equals_none(name, P.EXCLUDE_SYSTEM)


def _young_adult(name: Column) -> Column:
    return P.contains_any(name, P.YOUNG_ADULT)


def _large_print(name: Column) -> Column:
    return P.contains_ignore_case(name, P.LARGE_PRINT)


def _no_magazine(name: Column) -> Column:
    return P.contains_none(name, P.MAGAZINE)


def _video_shelf(name: Column) -> Column:
    return P.contains_any(name, P.VIDEO)


def _no_video_no_magazine(name: Column) -> Column:
    return P.contains_none(name, P.VIDEO + P.MAGAZINE)


def _no_video_no_magazine_as_shipped(name: Column) -> Column:
    return P.contains_none(name, P.VIDEO + P.MAGAZINE_AS_SHIPPED)


def _video_modifier() -> Column:
    return P.equals_any("circ_modifier", P.VIDEO_MODIFIERS)


def _audiobook_modifier() -> Column:
    return P.equals_any("circ_modifier", P.AUDIOBOOK_MODIFIERS)


def _non_dvd_modifier() -> Column:
    return P.contains_none("circ_modifier", (P.DVD_TOKEN,))


_NEW = dict(family="new", non_serial=True, in_years=True)
_SYS = dict(level="system", location_owned=True, title_owned=True)

NEW_ITEMS_ALL = ListSpec("new_items_all", "sagenewitems", level="all",
                         location_name=_excl_all, **_NEW)
NEW_YOUNG_ADULT_ALL = ListSpec("new_young_adult_all", "sagenewyoungadult", level="all",
                               location_name=_young_adult, **_NEW)
NEW_KIDS_ALL = ListSpec("new_kids_all", "sagenewkids", "new", "all", location="visible",
                        location_name=P.kids_name)
NEW_LARGE_PRINT_ALL = ListSpec("new_large_print_all", "sagenewlp", "new", "all",
                               location_name=_large_print, in_years=True)
NEW_VIDEO_ALL = ListSpec("new_video_all", "sagenewdvds", "new", "all", location=None,
                         copy_test=_video_modifier, in_years=True)
NEW_AUDIOBOOKS_ALL = ListSpec("new_audiobooks_all", "sagenewaudiobooks", "new", "all",
                              location=None, copy_test=_audiobook_modifier, in_years=True)
NEW_ITEMS_SYSTEM = ListSpec("new_items_system", "newitems", location_name=_excl_system,
                            **_NEW, **_SYS)
NEW_YOUNG_ADULT_SYSTEM = ListSpec("new_young_adult_system", "newyoungadult",
                                  location_name=_young_adult, **_NEW, **_SYS)
NEW_KIDS_SYSTEM = ListSpec("new_kids_system", "newkids", location="visible",
                           location_name=P.kids_name, **_NEW,
                           **{**_SYS, "location_owned": False})
NEW_ITEMS_BRANCH = ListSpec("new_items_branch", "newitemsbranch", "new_pool", "branch",
                            location_owned=True, title_owned=True, non_serial=True,
                            in_years=True)

RETURNED_ALL = ListSpec("returned_all", "sagerecentreturned", "returned", "all", pool_size=200)
RETURNED_SYSTEM = ListSpec("returned_system", "recentreturned", "returned", "system",
                           location_owned=True, pool_size=200)

_TOP = dict(family="borrowed", pool_size=None)
TOP_14D_ALL = ListSpec("top_14d_all", "sagelast14daytopcirc", level="all",
                       location_name=_no_magazine, days=14, **_TOP)
TOP_14D_SYSTEM = ListSpec("top_14d_system", "last14daytopcirc", level="system",
                          location_owned=True, location_name=_no_magazine, days=14, **_TOP)
TOP_90D_SYSTEM = TOP_14D_SYSTEM.but(key="top_90d_system", description="last90daytopcirc",
                                    days=90)
TOP_90D_VIDEO_SYSTEM = TOP_90D_SYSTEM.but(key="top_90d_video_system",
                                          description="last90daytopcircdvd",
                                          location_name=_video_shelf)
TOP_90D_NONVIDEO_SYSTEM = TOP_90D_SYSTEM.but(key="top_90d_nonvideo_system",
                                             description="last90daytopcircnodvd",
                                             location_name=_no_video_no_magazine,
                                             copy_test=_non_dvd_modifier)

# Variants kept for comparison with lists produced before the fixes above.
TOP_90D_SYSTEM_AS_SHIPPED = TOP_90D_VIDEO_SYSTEM.but(key="top_90d_system_as_shipped",
                                                     description="last90daytopcirc")
TOP_90D_NONVIDEO_SYSTEM_AS_SHIPPED = TOP_90D_NONVIDEO_SYSTEM.but(
    key="top_90d_nonvideo_system_as_shipped",
    location_name=_no_video_no_magazine_as_shipped)
# The consortium new-items list with every eligible copy as a candidate.
NEW_ITEMS_ALL_NO_POOL = NEW_ITEMS_ALL.but(key="new_items_all_no_pool", pool_size=None)

# The 16 types of the nightly refresh, and the branch type of the branch refresh.
NIGHTLY = (NEW_ITEMS_ALL, NEW_YOUNG_ADULT_ALL, NEW_KIDS_ALL, NEW_LARGE_PRINT_ALL, NEW_VIDEO_ALL,
           NEW_AUDIOBOOKS_ALL, NEW_ITEMS_SYSTEM, NEW_YOUNG_ADULT_SYSTEM, NEW_KIDS_SYSTEM,
           RETURNED_ALL, RETURNED_SYSTEM, TOP_14D_ALL, TOP_14D_SYSTEM, TOP_90D_SYSTEM,
           TOP_90D_VIDEO_SYSTEM, TOP_90D_NONVIDEO_SYSTEM)
BRANCH = (NEW_ITEMS_BRANCH,)
MANAGED = NIGHTLY + BRANCH
VARIANTS = (TOP_90D_SYSTEM_AS_SHIPPED, TOP_90D_NONVIDEO_SYSTEM_AS_SHIPPED, NEW_ITEMS_ALL_NO_POOL)

BY_KEY = {s.key: s for s in MANAGED + VARIANTS}
BY_DESCRIPTION = {s.description: s for s in MANAGED}
SCOPED = tuple(s for s in MANAGED if s.scoped)

AS_OF = "2016-07-01 00:00:00"
