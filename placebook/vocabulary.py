"""Knowledge graph identifiers and default languages used by the gazetteer."""

CITY_CLASS = "Q515"

INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
COORDINATE = "P625"
COUNTRY = "P17"
LOCATED_IN = "P131"
POPULATION = "P1082"
COUNTRY_CODE = "P297"
LABEL = "label"
ALIAS = "altLabel"
MERGED_INTO = "sameAs"

# Maps each record field that holds a linked entity's label to the property linking to that entity.
LINKED_FIELDS = {"country": COUNTRY, "admin_region": LOCATED_IN}

# Used when an entity has no label in the requested language.
FALLBACK_LANGUAGE = "en"

# BCP 47 tags of the languages a run builds by default, in manifest order.
DEFAULT_LANGUAGES = tuple("""
    en de fr es it pt pl nl ru ja zh ar ko sv tr fi hu no cs sk da uk ro el he id th vi hi bn fa ms
    tl ca sr hr bg sl lt lv et is ga sq mk be ka hy az kk uz ta te mr ur sw af eu gl cy br lb mt eo
    la
    """.split())
