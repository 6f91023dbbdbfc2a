"""Machine learning models trained on the mail or on rated sentences."""
