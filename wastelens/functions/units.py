"""Mass units for converting ounce totals."""

# Ounces per unit: 16 ounces to the avoirdupois pound, 32,000 to the short ton,
# and 0.028349523125 kilograms to the ounce.
OUNCES_PER_POUND = 16
OUNCES_PER_SHORT_TON = 32000
KILOGRAMS_PER_OUNCE = 0.028349523125
