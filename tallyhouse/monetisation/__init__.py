"""In-game monetisation analytics: payers, item sales and purchase behaviour by player segment."""
