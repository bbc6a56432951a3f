"""Gazetteers used by the PII labelers. All entries are lowercase."""

# Common given names and surnames in several languages.
PERSON_NAMES = """
    ahmed aisha alice amit ana andrew anna anthony antonio barbara carlos carmen charles chen claire daniel david
    elena elizabeth emily emma fatima george hans helen isabel james jane jean jennifer jessica john jose joseph
    juan julia karen klaus laura linda lisa luis maria marie mary matthew michael mohammed olivia patricia paul
    peter pierre priya rahul richard robert sarah sofia sophie susan thomas wei william yuki
    anderson davis dubois fernandez fischer garcia gonzalez johnson jones khan kim kumar lopez martin martinez
    miller müller nguyen patel rodriguez sanchez schmidt schneider sharma singh smith taylor wang williams wilson
""".split()

# Words indicating that a pair of capitalised words names a place, organisation, document or date.
OTHER_NAMES = """
    agency airport april association august avenue bank city college commons company corporation council county
    december department east february friday general group hotel inc institute island january july june kingdom
    lake licence license limited ltd monday museum national new north november october park public republic
    reserved rights river road saint san saturday school september south states street sunday the thursday
    tuesday united university version wednesday west
""".split()

# Street suffixes.
STREET_WORDS = "ave avenue blvd boulevard close court crescent drive lane place rd road square st street way".split()

# Widely used top-level domains.
TOP_LEVEL_DOMAINS = "au br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org pl ru se uk us".split()

# Local parts of role-based (non-personal) email addresses.
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster".split()

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 64 65".split()
)

# Widely used country calling codes.
CALLING_CODES = "1 20 234 27 30 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 62 63 7 81 82 86 880 90 91 92".split()

# Prefixes of toll-free numbers, which belong to businesses.
TOLL_FREE_PREFIXES = "0800 800 833 844 855 866 877 888".split()

# Prefixes of private, local and documentation IP ranges, which do not identify a person.
RESERVED_NETWORKS = (
    "0. 10. 127. 169.254. 172.16. 192.0.2. 192.168. 198.51.100. 203.0.113. 255.".split()
)

# IBAN country codes.
ACCOUNT_COUNTRIES = (
    "ae at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro sa se tr".split()
)

# Context words indicating that the following number or name is technical or commercial.
TECHNICAL_CUES = "build chapter invoice isbn model order ref release section serial sku tracking version".split()

# Context words indicating that the following value belongs to a person.
PERSONAL_CUES = "customer employee her his mein meine my patient personal your".split()
