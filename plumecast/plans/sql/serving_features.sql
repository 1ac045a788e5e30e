-- The features of all stored days under the scaler of the model in use.
WITH given_air AS ${air_days}
FROM ${current_features}
