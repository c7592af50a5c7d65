-- with: response_validation
-- Every response once, accepted or quarantined: the rows of the validation.
SELECT * FROM response_validation
