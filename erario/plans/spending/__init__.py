"""Education spending per city and year: amounts, shares, rankings, trends and forecasts."""
