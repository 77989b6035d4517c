"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""
