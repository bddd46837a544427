"""Models trained on the star schema and the lab feed."""
