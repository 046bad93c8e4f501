"""Keys, measures and reporting rules shared by all jobs."""

RESULT_KEY = ("tournament_id", "player_id")
PLAYER_SEASON_KEY = ("season", "player_id")
EVENT_KEY = ("season", "tournament_id")

# Strokes gained (SG) against the field; higher is better. The four skills are putting, around
# the green, approach and off the tee. The source data also includes tee to green and the total.
SKILLS = ("sg_putt", "sg_arg", "sg_app", "sg_ott")
SG_MEASURES = (*SKILLS, "sg_t2g", "sg_total")

# Data for earlier seasons is too sparse for their averages to be comparable.
FIRST_SEASON = 2017

# Season averages over fewer tournaments than this are too noisy to be meaningful.
MIN_TOURNAMENTS = 10
