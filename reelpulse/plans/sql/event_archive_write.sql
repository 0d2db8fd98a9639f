SELECT topic, "partition", "offset", batch_id, kafkaTopic, pkg, uuid, rectime, date, nameId, name, cid, specId, topicId,
  topicTitle, channel, region, isVip, duration, session
FROM readable
