"""Load the star schema's dimensions, facts and indicators, individually or together."""
