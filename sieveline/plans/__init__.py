"""The grocery-ordering model: contracts, star-model builders, metrics and stages."""
